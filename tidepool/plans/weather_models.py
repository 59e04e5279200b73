"""Models of temperature readings: frost odds, temperature classes and estimates for missing temperatures."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.functions import weather as W
from tidepool.plans.weather import weather_lines
from tidepool.plans.weather_stats import readings_with_position

CLASSES = ("frost", "mild", "warm")
#: Feature -> (first character, length, value that stands for "not measured").
FIELDS = {"latitude": (29, 6, 99999), "elevation": (47, 5, 9999), "month": (20, 2, None), "dew_point": (94, 5, 9999), "pressure": (100, 5, 99999)}

#: Readings that boosted trees learn from in one task, which holds them in memory and reads them in every step.
READINGS_PER_TASK = 100_000


def _features(line: Column, names: tuple[str, ...]) -> dict[str, Column]:
    """The named fields as doubles, null where unreadable or not measured."""
    def number(start, length, missing):
        value = F.substring(line, start, length).try_cast("int")
        return F.when(value != missing, value).cast("double") if missing is not None else value.cast("double")
    return {name: number(*FIELDS[name]) for name in names}


def _odd_minute(line: Column) -> Column:
    return F.coalesce(F.substring(line, 26, 2).try_cast("int") % 2 == 1, F.lit(False))


def frost_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of frost on latitude and elevation, with standard errors, p-values and fit quality.

    Readings are counted per position first; each Newton step is one aggregate over those counts.  Without a
    finite best fit (no readings, one outcome only, outcomes that the position separates, or
    positions on a line) there are no rows.
    """
    schema = "term string, estimate double, std_error double, z double, p_value double"
    r = readings_with_position(spark, data_dir).where(F.col("abs_latitude").isNotNull() & F.col("elevation").isNotNull())
    cells = r.groupBy("abs_latitude", "elevation").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.count_if(F.col("temperature") < 0).cast("double").alias("y")).persist()
    try:
        s = cells.agg(F.sum("n"), F.sum("y"), *(f(c) for c in ("abs_latitude", "elevation") for f in (F.avg, F.stddev_pop))).first()
        n, y, centre, scale = s[0] or 0.0, s[1] or 0.0, np.array([s[2], s[4]], float), np.array([s[3], s[5]], float)
        fit = _newton(cells, centre, scale) if 0 < y < n and scale.min() > 0 else None
    finally:
        cells.unpersist()
    if fit is None:
        return spark.createDataFrame([], schema)
    beta, information, log_likelihood = fit
    # From centred and scaled columns back to degrees and metres.
    back = np.array([[1, -centre[0] / scale[0], -centre[1] / scale[1]], [0, 1 / scale[0], 0], [0, 0, 1 / scale[1]]])
    estimate, errors = back @ beta, np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
    rows = [(t, float(b), float(e), float(b / e), math.erfc(abs(b / e) / math.sqrt(2)))
            for t, b, e in zip(("intercept", "abs_latitude", "elevation"), estimate, errors)]
    null_deviance = -2 * (y * math.log(y / n) + (n - y) * math.log(1 - y / n))
    quality = {"deviance": -2 * log_likelihood, "null_deviance": null_deviance, "aic": -2 * log_likelihood + 6}
    return spark.createDataFrame(rows + [(t, v, None, None, None) for t, v in quality.items()], schema)


def _newton(cells: DataFrame, centre: np.ndarray, scale: np.ndarray, steps: int = 200):
    """Coefficients, Fisher information and log-likelihood at the maximum, or None if there is none."""
    x = [F.lit(1.0), *((F.col(c) - float(m)) / float(d) for c, m, d in zip(("abs_latitude", "elevation"), centre, scale))]
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]

    def at(beta):
        z = sum((F.lit(float(b)) * c for b, c in zip(beta, x)), F.lit(0.0))
        p = 1 / (1 + F.exp(-z))
        likelihood = F.col("y") * z - F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))
        row = cells.agg(F.sum(likelihood), *(F.sum((F.col("y") - F.col("n") * p) * c) for c in x),
                        *(F.sum(F.col("n") * p * (1 - p) * x[i] * x[j]) for i, j in pairs)).first()
        information = np.zeros((3, 3))
        for (i, j), v in zip(pairs, row[4:]):
            information[i, j] = information[j, i] = v
        return row[0], np.array(row[1:4], float), information

    beta = np.zeros(3)
    value, gradient, information = at(beta)
    for _ in range(steps):
        if not np.isfinite(information).all() or np.linalg.cond(information) > 1e12:
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-9 * (1 + np.abs(beta).max()):
            return beta, information, value
        new = at(beta + step)
        while new[0] < value - 1e-9 * abs(value):
            step = step / 2
            new = at(beta + step)
        beta, (value, gradient, information) = beta + step, new
    return None


def temperature_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and scores of a classifier of readings into frost, mild (from 0 degrees) and warm (from 20).

    Readings of an odd minute are held out.  A feature that is unreadable counts as zero and sets a marker.
    Without readings to learn from there are no rows.
    """
    from pyspark.ml.classification import LogisticRegression
    line, names = F.col("line"), ("latitude", "elevation", "month", "dew_point")
    r = W.valid_readings(weather_lines(spark, data_dir), extra=_features(line, names) | {"held": _odd_minute(line)})
    angle = F.col("month") * (math.pi / 6)
    columns = {c: F.col(c) for c in names} | {"from_equator": F.abs("latitude"), "winter": F.cos(angle), "spring": F.sin(angle)}
    truth = F.when(F.col("temperature") < 0, 0.0).when(F.col("temperature") >= 200, 2.0).otherwise(1.0)
    data = r.select("held", truth.alias("label"), *(F.coalesce(c, F.lit(0.0)).alias(n) for n, c in columns.items()),
                    *(F.col(c).isNull().cast("double").alias(f"no_{c}") for c in names))
    train = data.where(~F.col("held"))
    if train.isEmpty():
        return spark.createDataFrame([], _REPORT)
    model = Pipeline(stages=[VectorAssembler(inputCols=data.columns[2:], outputCol="features"),
                             LogisticRegression(family="multinomial", maxIter=100)]).fit(train)
    counts = model.transform(data.where("held")).groupBy("label", "prediction").count().collect()  # nine rows at most
    table = np.zeros((3, 3), np.int64)
    for label, prediction, count in counts:
        table[int(label), int(prediction)] = count
    return spark.createDataFrame(class_report(table), _REPORT)


_REPORT = ("class string, readings bigint, predicted_frost bigint, predicted_mild bigint, predicted_warm bigint, "
           "precision double, recall double, f1 double")


def class_report(table: np.ndarray) -> list[tuple]:
    """A row per class of a confusion matrix (truth by prediction) and one for all, weighted by readings."""
    def ratio(a, b):
        return float(a / b) if b else 0.0
    scores = []
    for i in range(len(table)):
        precision, recall = ratio(table[i, i], table[:, i].sum()), ratio(table[i, i], table[i].sum())
        scores.append((precision, recall, ratio(2 * precision * recall, precision + recall)))
    of_class = table.sum(axis=1)
    means = [ratio(of_class @ np.array(column), of_class.sum()) for column in zip(*scores)]
    rows = [(c, int(n), *map(int, t), *s) for c, n, t, s in zip(CLASSES, of_class, table, scores)]
    return [*rows, ("all", int(of_class.sum()), *map(int, table.sum(axis=0)), *means)]


def dealt_out(readings: DataFrame, most: int | None = None) -> DataFrame | None:
    """``readings`` in so many partitions that one holds about ``most`` at most, or None if there are none."""
    tasks = -(-readings.count() // (most or READINGS_PER_TASK))
    if not tasks:
        return None
    return readings.repartition(tasks) if tasks > readings.rdd.getNumPartitions() else readings


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of missing temperatures by boosted trees, beside held-out readings that show their error.

    Readings of an odd minute are held out.  An unreadable feature takes a value below all others, which trees can
    split off.  Without readings to learn from there are no rows.
    """
    from pyspark.ml.regression import GBTRegressor
    line = F.col("line")
    features = {n: F.coalesce(c, F.lit(-1e6)) for n, c in _features(line, tuple(FIELDS)).items()}
    rows = weather_lines(spark, data_dir).where(W.is_valid(line) | ((F.length(line) >= 93) & W.is_missing(line))).select(
        W.station_id(line).alias("station"), W.observed_at(line).alias("observed_at"),
        F.when(W.is_valid(line), W.signed_int(W.temperature_text(line))).alias("temperature"),
        _odd_minute(line).alias("held"), *(c.alias(n) for n, c in features.items())).where("observed_at is not null")
    train = dealt_out(rows.where(F.col("temperature").isNotNull() & ~F.col("held")).select(F.col("temperature").cast("double").alias("label"), *features))
    if train is None:
        return spark.createDataFrame([], "station string, observed_at timestamp, temperature int, predicted double")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"),
                             GBTRegressor(maxIter=10, maxDepth=6, stepSize=0.3, seed=1)]).fit(train)
    return model.transform(rows.where(F.col("temperature").isNull() | F.col("held"))).select(
        "station", "observed_at", "temperature", F.col("prediction").alias("predicted"))
