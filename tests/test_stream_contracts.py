"""Stream and record-format guarantees: schema resolution, optional sinks and restarts."""

from __future__ import annotations

import copy
import datetime as dt

import pytest

from tidepool.streaming import clicks, topics

TOPIC_SCHEMA = "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, msg_ts timestamp"


def _clicks(spark):
    t0 = 1_772_409_600_000
    rows = [("1.1.1.1", t0, "/a", "-", "ua", None), ("1.1.1.1", t0, "/a", "-", "ua", None), ("2.2.2.2", t0 + 9, "/b", "", "", 4)]
    return spark.createDataFrame(rows, "ip string, ts_ms long, url string, referrer string, useragent string, session_id int")


def test_reader_schema_renames_adds_and_drops(spark, table_dir):
    d = table_dir(click_log=_clicks(spark))
    got = sorted(map(tuple, clicks.click_schema_evolution(spark, d).collect()), key=repr)
    assert got == sorted([("1.1.1.1", 1_772_409_600_000, "/a", "-", None, ""), ("1.1.1.1", 1_772_409_600_000, "/a", "-", None, ""),
                          ("2.2.2.2", 1_772_409_600_009, "/b", "", 4, "")], key=repr)


def test_incompatible_reader_schema_fails(spark, table_dir):
    d = table_dir(click_log=_clicks(spark))
    bad = copy.deepcopy(clicks.READER_SCHEMA)
    for f in bad["fields"]:
        if f["name"] == "url":
            f["type"] = "int"
    with pytest.raises(Exception):
        clicks.click_schema_evolution(spark, d, reader_schema=bad).collect()


def _records(n, start=0):
    base = dt.datetime(2026, 3, 2, 10, 0)
    return [("sentences", 0, start + i, None, f"v{start + i}", base + dt.timedelta(seconds=30 * (start + i))) for i in range(n)]


def test_optional_sink_failure_does_not_stop_the_feed(spark, table_dir, tmp_path):
    d = table_dir(topic_messages=spark.createDataFrame(_records(5) + _records(1) + [("x", 1, 0, None, None, dt.datetime(2026, 3, 2))],
                                                       TOPIC_SCHEMA))
    calls = []

    def broken_sink(batch, batch_id):
        calls.append(batch_id)
        raise IOError("made-up sink outage for the test")

    out = str(tmp_path / "fan")
    got = topics.fan_out_feed(spark, d, output=out, optional_sink=broken_sink).collect()
    assert calls and sorted(r["msg_offset"] for r in got) == [0, 1, 2, 3, 4]
    failures = spark.read.parquet(f"{out}/sink_failures").collect()
    assert failures and "outage" in failures[0]["error"]
    assert spark.read.parquet(f"{out}/topic_sink").count() == 5


def test_landing_by_minute_survives_restart(spark, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "landed")
    spark.createDataFrame(_records(4), TOPIC_SCHEMA).coalesce(1).write.parquet(f"{data}/topic_messages.parquet")
    first = topics.land_feed_by_time(spark, data, output=out).collect()
    assert sorted(r["minute_path"] for r in first) == ["2026/03/02/10/00", "2026/03/02/10/00", "2026/03/02/10/01", "2026/03/02/10/01"]
    more = _records(3, start=4) + _records(2)  # two redelivered copies
    spark.createDataFrame(more, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{data}/topic_messages.parquet")
    second = topics.land_feed_by_time(spark, data, output=out).collect()
    assert sorted(r["msg_offset"] for r in second) == list(range(7))
