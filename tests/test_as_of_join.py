"""The as-of join against looking every row up, and streams that publish whole tables or stop for good."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidepool.operators.as_of import as_of_join
from tidepool.streaming import trades, words

START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("slice_seconds", [7, 3600])
def test_newest_earlier_change_is_found(spark, slice_seconds):
    rng = random.Random(2)
    keys = ["a", "a", "a", "b", "c", None]
    rows = [(i, rng.choice(keys), START + dt.timedelta(seconds=rng.randrange(200))) for i in range(300)]
    changes = [(rng.choice(keys[:4]), START + dt.timedelta(seconds=rng.randrange(40, 200)), i, rng.choice(["x", "y", "z", None])) for i in range(60)]
    expected = {}
    for i, key, time in rows:
        earlier = [c for c in changes if c[0] == key and key and c[1] <= time]
        expected[i] = max(earlier, key=lambda c: c[1:3])[3] if earlier else None
    facts = spark.createDataFrame(rows, "id int, ticker string, at timestamp").repartition(3)
    log = spark.createDataFrame([*changes, (None, START, 99, "never")], "ticker string, at timestamp, seq int, name string")
    got = as_of_join(facts, log, "ticker", "at", "seq", ["name"], slice_seconds)
    assert got.columns == ["id", "ticker", "at", "name"]
    assert sorted((r["id"], r["name"] or "") for r in got.collect()) == sorted((i, n or "") for i, n in expected.items())
    assert len({n for n in expected.values()}) == 4


def test_every_batch_publishes_the_complete_table(spark, tmp_path):
    source, output = tmp_path / "in", str(tmp_path / "out")
    schema = "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, msg_ts timestamp"
    for i, text in enumerate(["a b", "b c"]):
        spark.createDataFrame([("sentences", 0, i, None, text, START)], schema).coalesce(1).write.mode("append").parquet(str(source / "topic_messages.parquet"))
        got = {r["word"]: r["count"] for r in words.running_word_count(spark, str(source), output).collect()}
    assert got == {"a": 1, "b": 2, "c": 1}
    assert spark.read.parquet(f"{output}/tables/batch=1").count() == 3


def test_a_stopped_test_stays_stopped(spark, tmp_path):
    source, output = tmp_path / "in", str(tmp_path / "out")

    def add(first, ask, bid):
        rows = [(kind, "T", price + i % 3, 1, START + dt.timedelta(seconds=first + i)) for kind, price in (("ASK", ask), ("BID", bid)) for i in range(30)]
        spark.createDataFrame(rows, "trade_type string, ticker string, price double, size int, trade_ts timestamp").coalesce(1) \
            .write.mode("append").parquet(str(source / "trades.parquet"))

    add(0, 10.0, 50.0)
    first = trades.streaming_ab_test(spark, str(source), output=output).collect()
    assert [r["stopped"] for r in first] == [True]
    add(100, 50.0, 10.0)
    assert trades.streaming_ab_test(spark, str(source), output=output).collect() == first
