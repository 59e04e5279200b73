"""Point lookups open only the files that hold the key; failing sinks never stop a feed."""

from __future__ import annotations

import datetime as dt

from tidepool.plans import weather
from tidepool.sources import sinks
from tidepool.streaming import topics


def test_lookup_opens_the_matching_file(spark, tmp_path):
    path = str(tmp_path / "sorted")
    df = spark.range(1000).selectExpr("id", "if(id < 300, 7, id) AS k", "id * 2 AS v")
    sinks.write_sorted_lookup(df.repartition(3), "k", path, files=8)
    assert len(spark.read.parquet(path).inputFiles()) > 3
    one = sinks.lookup_by_key(spark, path, "k", 500)
    assert len(one.inputFiles()) == 1 and [r["v"] for r in one.collect()] == [1000]
    frequent = sinks.lookup_by_key(spark, path, "k", 7)
    assert frequent.count() == 300 and len(frequent.inputFiles()) > 1
    assert sinks.lookup_by_key(spark, path, "k", 7, first=True).count() == 1
    assert sinks.lookup_by_key(spark, path, "k", -1).count() == 0


def test_readings_are_looked_up_in_sorted_files(spark, table_dir, tmp_path):
    """The weather lines are made up."""
    lines = [f"0000{i % 5:06d}00001195001011200".ljust(87, "x") + f"{t:+05d}1" for i, t in enumerate([*range(-200, 200), 0, 0])]
    folder = table_dir(weather_lines=spark.createDataFrame([("f", x) for x in [*lines, "", "short"]], "source_file string, line string"))
    store = str(tmp_path / "store")
    got = weather.lookup_readings_by_temperature(spark, folder, 0, store)
    assert sorted(r["line"] for r in got.collect()) == sorted(x for x in lines if x[87:92] == "+0000") and got.count() == 3
    other = weather.lookup_readings_by_temperature(spark, folder, -150, store)
    assert len(other.inputFiles()) == 1 and [r["temperature"] for r in other.collect()] == [-150]
    assert weather.lookup_readings_by_temperature(spark, folder, 999, store).count() == 0
    assert len(list((tmp_path / "store" / "sorted").iterdir())) == 1


def test_only_the_file_sink_can_stop_the_feed(spark, table_dir, tmp_path):
    rows = [("t", 0, i, None, f"v{i}", dt.datetime(2026, 3, 2)) for i in range(5)]
    folder = table_dir(topic_messages=spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, msg_ts timestamp"))

    def fail(records, batch_id):
        raise RuntimeError("made-up failure")

    output = str(tmp_path / "out")
    assert topics.fan_out_feed(spark, folder, output, optional_sink=fail, publish=fail).count() == 5
    assert {r["sink"] for r in spark.read.parquet(f"{output}/sink_failures").collect()} == {"topic", "optional"}
