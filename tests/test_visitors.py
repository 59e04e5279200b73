"""The survival fit recovers planted values and maximises the likelihood; return times follow from it."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators.survival import fit_survival
from tidepool.plans.visitors import visitor_return_times, visits


@pytest.fixture(scope="module")
def times():
    """Times with known coefficients, cut off at a random moment for about a third of the rows."""
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(2, 20_000))
    time = np.exp(1.5 + 0.7 * x - 0.4 * y + 0.5 * np.log(rng.exponential(size=len(x))))
    cut = rng.exponential(12.0, len(x))
    return [(float(min(t, c)), bool(t <= c), float(a), float(b), 3.0) for t, c, a, b in zip(time, cut, x, y)]


SCHEMA = "time double, event boolean, x double, y double, same double"


def log_likelihood(rows, a, b, c, s):
    z = [((math.log(t) - a - b * x - c * y) / s, e) for t, e, x, y, _ in rows]
    return sum(e * (v - math.log(s)) - math.exp(v) for v, e in z)


def test_fit_recovers_planted_coefficients(spark, times):
    df = spark.createDataFrame([*times, (0.0, False, 1.0, 1.0, 3.0), (None, True, 1.0, 1.0, 3.0)], SCHEMA)
    m = fit_survival(df, "time", "event", ["x", "same", "y"])
    assert [m.intercept, m.coefficients["x"], m.coefficients["y"], m.scale] == pytest.approx([1.5, 0.7, -0.4, 0.5], abs=0.02)
    assert m.coefficients["same"] == 0.0 and m.steps < 20
    best = [m.intercept, m.coefficients["x"], m.coefficients["y"], m.scale]
    top = log_likelihood(times, *best)
    assert all(log_likelihood(times, *(v + d * (i == j) for j, v in enumerate(best))) < top for i in range(4) for d in (-1e-3, 1e-3))
    half = spark.createDataFrame([(0.0, 0.0, 9.0)], "x double, y double, same double").select(m.quantile(0.5)).first()[0]
    assert half == pytest.approx(math.exp(m.intercept) * math.log(2) ** m.scale)


def test_fit_without_events_or_rows(spark, times):
    df = spark.createDataFrame(times[:50], SCHEMA)
    assert fit_survival(df.withColumn("event", F.lit(False)), "time", "event", ["x"]) is None
    assert fit_survival(df.where("false"), "time", "event", ["x"]) is None


def test_visits_count_time_away(spark, table_dir):
    hour = 3_600_000
    clicks = [("a", 0, "u"), ("a", 1000, "v"), ("a", 1000, "v"), ("a", hour + 1000, "u"), ("b", hour, "u"), ("b", 5 * hour, "w"), ("c", 2 * hour, "u")]
    df = spark.createDataFrame([(*c, "-", "agent", None) for c in clicks], "ip string, ts_ms long, url string, referrer string, useragent string, session_id int")
    got = {(r["ip"], r["session"]): (r["clicks"], r["returned"], r["away_hours"]) for r in visits(df).collect()}
    assert got == {("a", 0): (2, True, 1.0), ("a", 1): (1, False, 4 - 1000 / hour), ("b", 0): (1, True, 4.0), ("b", 1): (1, False, 0.0), ("c", 0): (1, False, 3.0)}
    rows = visitor_return_times(spark, table_dir(click_log=df)).collect()
    assert len(rows) == 5 and all(0 < r["hours_30"] < r["hours_60"] for r in rows)
    alone = visitor_return_times(spark, table_dir(click_log=df.where("ip = 'c'"))).first()
    assert (alone["away_hours"], alone["hours_30"], alone["hours_60"]) == (0.0, None, None)
