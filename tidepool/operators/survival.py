"""Times until an event of which some are only known to be longer, as a regression fitted by distributed Newton steps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class SurvivalModel:
    """ln(time) = intercept + sum of coefficient * feature + scale * e, where exp(e) is exponential with mean 1."""

    intercept: float
    coefficients: dict[str, float]
    scale: float
    steps: int

    def quantile(self, share: float) -> Column:
        """The time by which ``share`` of such rows have had the event."""
        log_time = sum((F.col(name) * c for name, c in self.coefficients.items()), F.lit(self.intercept))
        return F.exp(log_time) * F.lit(float(-np.log1p(-share)) ** self.scale)


def fit_survival(df: DataFrame, time: str, event: str, features: list[str], tolerance: float = 1e-10, most_steps: int = 100) -> SurvivalModel | None:
    """Maximum likelihood over the rows with a positive ``time``; where ``event`` is false, the true time is longer.

    Divided by the scale, the coefficients make the likelihood concave, so Newton's method finds its only maximum.
    Every step is one aggregate of about (features + 2) ** 2 / 2 sums, whatever the number of rows.  Equal rows are combined
    first.  A feature that never changes gets 0.  Returns None if no row has had the event.  Rows with nulls are left out.
    """
    known = df.select(F.log(F.when(F.col(time) > 0, F.col(time))).alias("_log"), F.col(event).cast("double").alias("_event"),
                      *(F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features))).dropna()
    rows = known.groupBy(*known.columns).agg(F.count(F.lit(1)).alias("_n")).persist()
    first = rows.agg(F.sum(F.col("_n") * F.exp("_log")), F.sum(F.col("_n") * F.col("_event")),
                     *(F.max(f"_x{i}") > F.min(f"_x{i}") for i in range(len(features)))).first()
    if not first[1]:
        rows.unpersist()
        return None
    used = [i for i, varies in enumerate(first[2:]) if varies]
    # z = rate * ln(time) - b . x is linear in the parameters; the likelihood is the sum of event * (z + ln(rate)) - exp(z).
    inputs = [F.col("_log"), F.lit(-1.0), *(-F.col(f"_x{i}") for i in used)]
    size = len(inputs)

    def likelihood(p: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((u * float(v) for u, v in zip(inputs[1:], p[1:])), inputs[0] * float(p[0]))
        at = rows.select(F.col("_n").cast("double").alias("n"), F.col("_event").alias("e"), z.alias("z"), F.exp(z).alias("w"),
                         *(u.alias(f"u{i}") for i, u in enumerate(inputs)))
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = at.agg(F.sum(F.expr("n * (e * z - w)")), F.sum(F.expr("n * e")), *(F.sum(F.expr(f"n * (e - w) * u{i}")) for i in range(size)),
                      *(F.sum(F.expr(f"n * w * u{i} * u{j}")) for i, j in pairs)).first()
        gradient, curve = np.array(sums[2:2 + size]), np.zeros((size, size))
        for (i, j), s in zip(pairs, sums[2 + size:]):
            curve[i, j] = curve[j, i] = s
        gradient[0] += sums[1] / p[0]
        curve[0, 0] += sums[1] / p[0] ** 2
        return sums[0] + sums[1] * np.log(p[0]), gradient, curve

    p = np.array([1.0, np.log(first[0] / first[1]), *[0.0] * len(used)])
    value, gradient, curve = likelihood(p)
    for steps in range(1, most_steps + 1):
        step, size_of_step = np.linalg.lstsq(curve, gradient, rcond=None)[0], 1.0
        while True:
            trial = p + size_of_step * step
            now = likelihood(trial) if trial[0] > 0 else (-np.inf, gradient, curve)
            if now[0] >= value - 1e-12 * abs(value) or size_of_step < 1e-9:
                break
            size_of_step /= 2
        p, (value, gradient, curve) = trial, now
        if size_of_step == 1.0 and np.max(np.abs(step) / (1 + np.abs(p))) < tolerance:
            break
    rows.unpersist()
    coefficients = dict.fromkeys(features, 0.0) | {features[i]: float(p[2 + at] / p[0]) for at, i in enumerate(used)}
    return SurvivalModel(float(p[1] / p[0]), coefficients, float(1 / p[0]), steps)
