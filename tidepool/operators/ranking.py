"""Top-n per group and global positions, both safe for hot groups and huge inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank", salt_col: Column | None = None, salt_buckets: int = 32) -> DataFrame:
    """Rows ranked 1..n within each group by ``order``.

    A hot group is first cut into ``salt_buckets`` slices (by a hash of the row, or ``salt_col``)
    and each slice keeps only its own top n.  The second pass then ranks at most
    ``salt_buckets * n`` rows per group, so no task ever sorts a whole hot group.
    """
    salt = salt_col if salt_col is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)


def partition_offsets(sorted_df: DataFrame) -> DataFrame:
    """One row per partition of ``sorted_df``: partition id and the number of rows before it."""
    counts = sorted_df.groupBy(F.spark_partition_id().alias("_pid")).count()
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_pid", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_before"))


def with_global_position(df: DataFrame, order: list[Column], position_col: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based place in the total order given by ``order``.

    The rows are range-partitioned by the order (Spark samples the boundaries), sorted inside
    each partition and checkpointed to the shared checkpoint folder, so both passes below see
    the same partitions.  Per-partition counts (one row per partition) give each partition's
    starting place; nothing is funnelled through a single task.
    """
    spark = df.sparkSession
    from tidepool.session import checkpoint_root
    checkpoint_root(spark)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    sorted_df = ranged.sortWithinPartitions(*order).checkpoint()
    offsets = partition_offsets(sorted_df)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_pid"),
                              F.monotonically_increasing_id().alias("_mid"))
    joined = tagged.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return joined.withColumn(position_col, F.col("_before") + within + F.lit(1)).drop("_pid", "_mid", "_before")


def with_running_totals(df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each new column in ``totals``, the sum of an old one over all rows up to this row's place in ``order``.

    Rows that are equal in ``order`` get equal totals.  The rows are range-partitioned and stored; each partition adds up
    its own rows and starts from the sums of the partitions before it (one row each).
    """
    from tidepool.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(*order).checkpoint().withColumn("_pid", F.spark_partition_id())
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_pid").agg(*(F.sum(old).alias(new) for new, old in totals.items()))
    sums = sums.select("_pid", *(F.coalesce(F.sum(new).over(earlier), F.lit(0)).alias(f"_before_{new}") for new in totals))
    within = Window.partitionBy("_pid").orderBy(*order)
    own = placed.select("*", *(F.sum(old).over(within).alias(new) for new, old in totals.items()))
    return own.join(F.broadcast(sums), "_pid").select(*df.columns, *((F.col(new) + F.col(f"_before_{new}")).alias(new) for new in totals))
