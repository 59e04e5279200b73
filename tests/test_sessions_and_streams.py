"""Sessions, moving averages and stream jobs, checked against brute-force definitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidepool.operators.sessions import sessionize
from tidepool.streaming import clicks, counter, trades, words
from tidepool.streaming.counter import moving_averages


def brute_sessions(events, gap):
    out, by_key = {}, {}
    for k, t, u in sorted(set(events), key=lambda e: (e[0], e[1], e[2])):
        prev = by_key.get(k)
        if prev is None:
            s = 0
        else:
            s = prev[1] + (1 if t - prev[0] > gap else 0)
        by_key[k] = (t, s)
        out[(k, t, u)] = s
    return out


def test_chunked_sessions_match_brute_force(spark):
    rng = random.Random(3)
    events = [("hot", rng.randrange(0, 400), f"u{rng.randrange(3)}") for _ in range(300)]
    events += [(f"k{i % 7}", rng.randrange(0, 400), "u") for i in range(80)]
    events += [("edge", 0, "a"), ("edge", 10, "a"), ("edge", 21, "a")]  # exactly the gap stays, one more splits
    df = spark.createDataFrame(sorted(set(events)), "ip string, ts long, url string")
    got = {(r["ip"], r["ts"], r["url"]): r["session"] for r in sessionize(df, "ip", "ts", 10, chunk=37, tiebreak=["url"]).collect()}
    assert got == brute_sessions(events, 10)
    assert [got[("edge", t, "a")] for t in (0, 10, 21)] == [0, 0, 1]


def test_click_sessions_from_stream(spark, table_dir):
    t0 = 1_772_409_600_000  # 2026-03-02 00:00 UTC
    rows = [("1.1.1.1", t0, "/a", "-", "", None), ("1.1.1.1", t0 + 1_800_000, "/b", "-", "", None),
            ("1.1.1.1", t0 + 3_600_001, "/c", "-", "", None), ("1.1.1.1", t0 + 3_600_001, "/c", "-", "", None),
            ("2.2.2.2", t0 + 5, "/a", "-", "", 3), ("1.1.1.1", t0 - 1, "/late", "-", "", None)]
    d = table_dir(click_log=spark.createDataFrame(rows, "ip string, ts_ms long, url string, referrer string, useragent string, session_id int"))
    got = sorted((r["ip"], r["ts_ms"] - t0, r["session"]) for r in clicks.sessionize_click_stream(spark, d).collect())
    assert got == [("1.1.1.1", -1, 0), ("1.1.1.1", 0, 0), ("1.1.1.1", 1_800_000, 0), ("1.1.1.1", 3_600_001, 1), ("2.2.2.2", 5, 0)]
    summaries = sorted(tuple(r) for r in clicks.session_summaries(spark, d).collect())
    assert [(ip, s - t0, dur, n) for ip, s, dur, n in summaries] == [
        ("1.1.1.1", -1, 1, 2), ("1.1.1.1", 1_800_000, 0, 1), ("1.1.1.1", 3_600_001, 0, 1), ("2.2.2.2", 5, 0, 1)]


def test_moving_average_example_and_carry_over():
    window = []
    assert list(moving_averages(["0", "1", "2", "3"], 3, window, None)) == [0, 0, 1, 2]
    assert list(moving_averages(["x", "-7"], 3, window, 2)) == [2, 0]  # repeat, then (2 + 3 - 7) / 3 = -0.67 truncated toward zero


def _topic_rows(values, topic="sentences", part=0, start=0):
    import datetime as dt
    base = dt.datetime(2026, 3, 2)
    return [(topic, part, start + i, None, v, base + dt.timedelta(seconds=start + i)) for i, v in enumerate(values)]


def test_running_counts_survive_a_restart(spark, tmp_path):
    schema = "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, msg_ts timestamp"
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    spark.createDataFrame(_topic_rows(["a b", "b c", None]), schema).coalesce(1).write.parquet(f"{data}/topic_messages.parquet")
    first = {r["word"]: r["count"] for r in words.running_word_count(spark, data, output=out).collect()}
    assert first == {"a": 1, "b": 2, "c": 1}
    # A second file arrives (with a redelivered copy of an earlier record); the same checkpoint resumes.
    more = _topic_rows(["c  d"], start=3) + _topic_rows(["a b"])
    spark.createDataFrame(more, schema).coalesce(1).write.mode("append").parquet(f"{data}/topic_messages.parquet")
    second = {r["word"]: r["count"] for r in words.running_word_count(spark, data, output=out).collect()}
    assert second == {"a": 1, "b": 2, "c": 2, "d": 1, "": 1}
    blocked = {r["word"]: r["count"] for r in words.blocklist_word_count(spark, data).collect()}
    assert blocked == {"d": 1, "": 1, None: 5}


def test_sliding_trade_windows_count_each_trade_five_times(spark, table_dir):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 0, 0, 10, 500000)
    rows = [("ask", "QX", 10.0, 1, t0), ("ASK", "QX", 20.0, 5, t0 + dt.timedelta(seconds=2)),
            ("ASK", "QX", 20.0, 5, t0 + dt.timedelta(seconds=2)), (None, "QX", 1.0, 1, t0)]
    d = table_dir(trades=spark.createDataFrame(rows, "trade_type string, ticker string, price double, size int, trade_ts timestamp"))
    got = {r["window_start"].second: (r["trades"], r["price_sum"], r["min_price"], r["avg_price"])
           for r in trades.sliding_trade_stats(spark, d).collect()}
    assert got == {6: (1, 10.0, 10.0, 10.0), 7: (1, 10.0, 10.0, 10.0), 8: (2, 30.0, 10.0, 15.0), 9: (2, 30.0, 10.0, 15.0),
                   10: (2, 30.0, 10.0, 15.0), 11: (1, 20.0, 20.0, 20.0), 12: (1, 20.0, 20.0, 20.0)}


def test_counter_moving_average_stream(spark, table_dir):
    schema = "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, msg_ts timestamp"
    rows = _topic_rows(["0", "1", "x", "2", "3"], topic="counter") + _topic_rows(["5", None], topic="counter", part=1)
    d = table_dir(topic_messages=spark.createDataFrame(rows, schema))
    got = {(r["msg_partition"], r["msg_offset"]): r["moving_avg"] for r in counter.counter_moving_average(spark, d).collect()}
    assert got == {(0, 0): 0, (0, 1): 0, (0, 2): 0, (0, 3): 1, (0, 4): 2, (1, 0): 5, (1, 1): 5}
