"""Order statistics computed from histograms, so no task ever holds a whole column.

A histogram has one row per distinct value with its multiplicity; it is as small as the
number of distinct values (word lengths, count values), never as large as the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def histogram_summary(hist: DataFrame, value: str, count: str) -> DataFrame:
    """One row: n, min, lower median (position floor((n + 1) / 2)), max, mean, population stddev."""
    running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    h = hist.select(value, F.col(count).cast("long").alias("_c"),
                    F.sum(count).over(running).alias("_cum"), F.sum(count).over(whole).alias("_n"))
    mid = F.floor((F.col("_n") + 1) / 2)
    mean = F.sum(F.col(value).cast("double") * F.col("_c")) / F.sum("_c")
    return h.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n"),
        F.min(value).alias("min"),
        F.min(F.when(F.col("_cum") >= mid, F.col(value))).alias("median"),
        F.max(value).alias("max"),
        mean.alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(F.col(value).cast("double") ** 2 * F.col("_c")) / F.sum("_c") - mean ** 2))
        .alias("stddev_pop"),
    )
