"""Join each row to the newest change at or before its time, in one sorted merge of both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def as_of_join(facts: DataFrame, changes: DataFrame, key: str, time: str, order: str, values: list[str], slice_seconds: int = 3600) -> DataFrame:
    """``facts`` with the ``values`` of the latest of ``changes`` with the same ``key`` whose ``time`` isn't later.

    Changes at one time rank by ``order``.  Rows without an earlier change, and those with a null key, get nulls.  Both tables
    are merged in slices of time, so a busy key is spread over tasks; each slice starts from the last change before
    it, found from one row per key and slice.  No row is ever paired with all changes of its key.
    """
    row, change = F.struct(*facts.columns), F.struct(*values)
    nothing = F.lit(None)
    merged = facts.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(True).alias("_is_row"), nothing.cast("long").alias("_order"), row.alias("_row"),
                          nothing.cast(changes.select(change).schema[0].dataType).alias("_change")).unionByName(
        changes.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(False).alias("_is_row"),
                                                     F.col(order).cast("long").alias("_order"), change.alias("_change")), allowMissingColumns=True)
    merged = merged.withColumn("_slice", F.floor(F.unix_micros("_time") / (slice_seconds * 1_000_000)))
    ends = merged.groupBy("_key", "_slice").agg(F.max_by("_change", F.when(~F.col("_is_row"), F.struct("_time", "_order"))).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(F.col("_key").alias("_k"), F.col("_slice").alias("_s"), F.last("_last", ignorenulls=True).over(before).alias("_start"))
    so_far = Window.partitionBy("_key", "_slice").orderBy("_time", "_is_row", "_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = merged.withColumn("_latest", F.last("_change", ignorenulls=True).over(so_far)).where("_is_row")
    joined = placed.join(starts, (F.col("_key") == F.col("_k")) & (F.col("_slice") == F.col("_s")), "left")
    latest = F.coalesce("_latest", "_start")
    return joined.select("_row.*", *(latest[v].alias(v) for v in values))
