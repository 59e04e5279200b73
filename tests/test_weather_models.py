"""Temperature models recover planted rules; reports equal hand-computed values."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from tidepool.plans import trades, weather_models


def line(temperature, minute=0, latitude=50000, elevation=100, dew=50, quality="1", month=1):
    text = [" "] * 104
    for start, value in ((5, "12345699999"), (16, f"1950{month:02}0112{minute:02}"), (29, f"{latitude:+06}"), (47, f"{elevation:+05}"),
                         (88, f"{temperature:+05}"), (93, quality), (94, f"{dew:+05}"), (100, "10132")):
        text[start - 1:start - 1 + len(value)] = value
    return "".join(text)


def table(spark, table_dir, lines):
    return table_dir(weather_lines=spark.createDataFrame([(x,) for x in lines], "line string"))


def test_frost_odds_maximise_the_likelihood(spark, table_dir):
    rng = random.Random(4)
    rows = []
    for _ in range(800):
        latitude, elevation = rng.randrange(0, 80, 5), rng.randrange(0, 3000, 500)
        frost = rng.random() < 1 / (1 + math.exp(5 - 0.08 * latitude - 0.001 * elevation))
        rows.append((latitude, elevation, frost))
    folder = table(spark, table_dir, [line(-5 if f else 5, latitude=a * 1000, elevation=e) for a, e, f in rows])
    got = {r["term"]: r for r in weather_models.frost_odds_model(spark, folder).collect()}
    x = np.array([(1, a, e) for a, e, _ in rows], float)
    y = np.array([f for *_, f in rows], float)
    p = 1 / (1 + np.exp(-x @ [got[t]["estimate"] for t in ("intercept", "abs_latitude", "elevation")]))
    assert np.abs(x.T @ (y - p)).max() < 1e-3
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    assert [got[t]["std_error"] for t in ("intercept", "abs_latitude", "elevation")] == pytest.approx(errors, rel=1e-6)
    assert got["deviance"]["estimate"] == pytest.approx(-2 * np.log(np.where(y > 0, p, 1 - p)).sum())
    assert abs(got["abs_latitude"]["estimate"] - 0.08) < 0.03


def test_separated_frost_has_no_fit(spark, table_dir):
    rows = [line(-5 if a > 40 else 5, latitude=a * 1000, elevation=e) for a in range(0, 80, 10) for e in (0, 100, 300)]
    assert weather_models.frost_odds_model(spark, table(spark, table_dir, rows)).count() == 0


def test_class_report_by_hand():
    rows = weather_models.class_report(np.array([[3, 1, 0], [1, 4, 0], [0, 0, 0]]))
    assert rows[0] == ("frost", 4, 3, 1, 0, 0.75, 0.75, 0.75)
    assert rows[2] == ("warm", 0, 0, 0, 0, 0.0, 0.0, 0.0)
    assert rows[3][:5] == ("all", 9, 4, 5, 0) and rows[3][6] == pytest.approx(7 / 9)


def test_missing_temperatures_follow_the_dew_point(spark, table_dir):
    lines = [line(d + 20, minute=m, dew=d) for d in range(-200, 200, 10) for m in range(6)]
    lines += [line(9999, dew=150), line(9999, dew=-150, quality="9"), line(9999, dew=9999), line(70, quality="3"), "short"]
    got = weather_models.fill_missing_temperatures(spark, table(spark, table_dir, lines)).collect()
    assert len(got) == 40 * 3 + 3 and all(r["predicted"] is not None for r in got)
    error = [r["predicted"] - r["temperature"] for r in got if r["temperature"] is not None]
    assert math.sqrt(np.mean(np.square(error))) < 30
    report = weather_models.temperature_class_report(spark, table(spark, table_dir, lines)).collect()
    assert [r["class"] for r in report] == ["frost", "mild", "warm", "all"] and report[3]["readings"] == 120
    assert report[3]["recall"] > 0.9


def test_more_readings_are_learned_by_more_tasks(spark):
    readings = spark.range(1000).coalesce(2)
    assert weather_models.dealt_out(readings, 100).rdd.getNumPartitions() == 10
    assert weather_models.dealt_out(readings, 1000).rdd.getNumPartitions() == 2
    assert weather_models.dealt_out(readings.where("id < 0")) is None


def test_no_readings(spark, table_dir):
    folder = table(spark, table_dir, ["short"])
    for job in (weather_models.frost_odds_model, weather_models.fill_missing_temperatures, weather_models.temperature_class_report):
        assert job(spark, folder).count() == 0


def test_ticker_overview_prefers_the_feed(spark, table_dir):
    t = [datetime.datetime(2020, 1, 1, h) for h in range(4)]
    made = [("ASK", "A", 1.5, 10, t[0]), ("ASK", "A", 1.5, 10, t[0]), ("BID", "A", 2.5, 5, t[1]), (None, "B", 7.0, None, t[1]), ("BID", "B", 8.0, 1, t[1])]
    messages = [("prices", 0, 1, "A", "30", t[1]), ("prices", 1, 0, "A", "40", t[2]), ("prices", 0, 2, "A", "x", t[3]), ("prices", 0, 3, "C", "9", t[0]),
                ("ticker_names", 0, 0, "A", "Alpha", t[0]), ("ticker_names", 0, 1, "D", "Delta", t[0])]
    folder = table_dir(
        trades=spark.createDataFrame(made, "trade_type string, ticker string, price double, size int, trade_ts timestamp"),
        topic_messages=spark.createDataFrame(
            messages, "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, msg_ts timestamp"))
    got = sorted(tuple(r) for r in trades.ticker_overview(spark, folder).collect())
    assert got == [("A", "Alpha", 2, 15, 40.0, "feed"), ("B", None, 2, 1, 8.0, "trade"), ("C", None, 0, 0, 9.0, "feed"),
                   ("D", "Delta", 0, 0, None, None)]
