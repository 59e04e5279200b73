"""Bucket and exact-size stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def bucket_sample(df: DataFrame, x: int, y: int, on: str) -> DataFrame:
    """Bucket ``x`` (1-based) of ``y`` on an integer column: value modulo y, taken non-negative, == x - 1."""
    if not 1 <= x <= y:
        raise ValueError("need 1 <= x <= y")
    return df.where(F.pmod(F.col(on), F.lit(y)) == x - 1)


def exact_stratified_sample(df: DataFrame, stratum, fractions: dict, seed: int, default_fraction: float = 0.0,
                            buckets: int = 4096) -> DataFrame:
    """Exactly ceil(f * n) rows of every stratum of n rows, chosen by a seeded random key.

    Each row draws u in [0, 1) from a seeded hash of its values.  A histogram of u over ``buckets`` buckets per stratum (small)
    tells which buckets are taken whole and which single boundary bucket is cut; only that
    bucket's rows (about n / buckets) are ranked.  No stratum is ever sorted in one task.
    """
    s = F.col(stratum) if isinstance(stratum, str) else stratum
    frac_map = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))]) if fractions else None
    f = F.coalesce(frac_map[s], F.lit(float(default_fraction))) if frac_map is not None else F.lit(float(default_fraction))
    # The random key is a seeded hash of the row, not rand(): it is evaluated in two branches
    # (histogram and selection) and must give every row the same value in both, whatever
    # order a shuffle delivers the rows in.
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    keyed = df.select("*", s.alias("_s"), f.alias("_f"), u.alias("_u"))
    keyed = keyed.withColumn("_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
    hist = keyed.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"), F.first("_f").alias("_f"))
    w = Window.partitionBy("_s").orderBy("_b")
    hist = (hist.withColumn("_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_total", F.sum("_n").over(Window.partitionBy("_s")))
            .withColumn("_want", F.ceil(F.col("_f") * F.col("_total") - F.lit(1e-9)))
            .withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_n"), F.col("_want") - F.col("_before")))))
    plan = hist.where(F.col("_take") > 0).select("_s", "_b", "_n", "_take")
    joined = keyed.join(plan, ["_s", "_b"])
    whole = joined.where(F.col("_take") == F.col("_n"))
    part = joined.where(F.col("_take") < F.col("_n"))
    wb = Window.partitionBy("_s", "_b").orderBy("_u")
    cut = part.withColumn("_r", F.row_number().over(wb)).where(F.col("_r") <= F.col("_take")).drop("_r")
    cols = df.columns
    return whole.select(*cols).unionByName(cut.select(*cols))
