"""Stored steps notice changed input, and the climate report counts each line once.  All weather lines are made up."""

from __future__ import annotations

import shutil

import pytest

from tidepool.plans.station_climate import station_climate_report
from tidepool.sources.steps import StepStore


def test_steps_run_again_only_for_changed_input(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "steps")

    def run(**parameters):
        store = StepStore(spark, root)
        rows = store.step("total", [source], lambda: spark.read.parquet(source).groupBy().sum("id"), **parameters).first()[0]
        return rows, store.computed

    spark.range(5).write.parquet(source)
    assert run() == (10, ["total"])
    assert run() == (10, [])
    assert run(scale=2) == (10, ["total"])
    spark.range(5, 7).write.mode("append").parquet(source)
    assert run() == (21, ["total"])
    assert run() == (21, [])


def test_failed_runs_are_not_reused(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(3).write.parquet(source)
    store = StepStore(spark, str(tmp_path / "steps"))

    def fail():
        return spark.range(4).selectExpr("if(id = 3, raise_error('made-up failure'), id) AS id")

    with pytest.raises(Exception, match="made-up failure"):
        store.step("a", [source], fail).count()
    assert store.step("a", [source], lambda: spark.range(3)).count() == 3 and store.computed == ["a"]


def line(station, year, temperature, quality="1", rest=""):
    return f"0000{station.replace('-', '')}{year}01011200".ljust(87, "x") + temperature + quality + rest


def test_report(spark, tmp_path):
    a, b, c = "111111-00001", "222222-00002", "333333-00003"
    lines = [line(a, "1950", "+0100"), line(a, "1950", "+0100"), line(a, "1950", "+0100", rest="other"), line(a, "1950", "-0051"),
             line(a, "1950", "+9999"), line(a, "1950", "+9999", "2"), line(a, "1950", "+0900", "2"), line(a, "1951", "+9999"),
             line(b, "1950", "+0001"), line(b, "1950", "+9999")[:92], line(c, "1950", "+0002"), line(a, "19x0", "+0500"), "", "short"]
    stations = [f"{a[:6]} {a[7:]} " + n.ljust(29) for n in ("ZETA", "  ALPHA", "")] + [f"{b[:6]} {b[7:]} ".ljust(42)]
    folder, output = str(tmp_path / "tables"), str(tmp_path / "out")
    spark.createDataFrame([("f", x) for x in lines], "source_file string, line string").write.parquet(f"{folder}/weather_lines.parquet")
    spark.createDataFrame([(x,) for x in stations], "line string").write.parquet(f"{folder}/station_lines.parquet")
    expected = [(a, 1950, "ALPHA", 3, 100, -51, 149 / 3, 2), (b, 1950, b, 1, 1, 1, 1.0, 0), (c, 1950, c, 1, 2, 2, 2.0, 0)]
    assert sorted(map(tuple, station_climate_report(spark, folder, output).collect())) == expected
    assert sorted(r["line"] for r in spark.read.parquet(f"{output}/bad_lines/*/*").collect()) == ["", line(a, "19x0", "+0500"), "short"]
    shutil.rmtree(f"{folder}/station_lines.parquet")
    spark.createDataFrame([(f"{c[:6]} {c[7:]} " + "GAMMA".ljust(29),)], "line string").write.parquet(f"{folder}/station_lines.parquet")
    again = station_climate_report(spark, folder, output)
    assert {r["name"] for r in again.collect()} == {a, b, "GAMMA"}
    assert [len(list((tmp_path / "out" / s).iterdir())) for s in ("bad_lines", "readings", "report")] == [1, 1, 2]
