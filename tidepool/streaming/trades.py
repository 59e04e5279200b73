"""Trade stream jobs: sliding-window statistics and a running two-sample test."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.special import t_two_sided_p
from tidepool.session import ensure_utc, work_path
from tidepool.sources.tables import stream_table
from tidepool.streaming.sinks import read_batches, run_foreach_batch

TRADE_COLUMNS = ["trade_type", "ticker", "price", "size", "trade_ts"]


def trade_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trades with exact duplicate deliveries removed (duplicates share every column)."""
    ensure_utc(spark)
    s = stream_table(spark, data_dir, "trades", max_files_per_trigger)
    return s.dropDuplicates(TRADE_COLUMNS)


def sliding_stats(trades: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Per ticker, upper-cased trade type and sliding window: count, price sum, minimum and mean."""
    win = F.window("trade_ts", size, slide)
    typed = trades.where(F.col("trade_type").isNotNull()).select(
        "ticker", F.upper("trade_type").alias("trade_type"), "price", win.start.alias("window_start"))
    return typed.groupBy("ticker", "trade_type", "window_start").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("price").alias("price_sum"), F.min("price").alias("min_price"))


def sliding_trade_stats(spark: SparkSession, data_dir: str, size: str = "5 seconds", slide: str = "1 second",
                        output: str | None = None) -> DataFrame:
    """Sliding-window trade statistics from the trade stream; null-type trades go to a side output.

    One stream query de-duplicates deliveries; each micro-batch writes its null-type trades to
    the side folder and its per-window partial aggregates (count, sum, minimum) to a folder
    named by batch id, so a replayed batch rewrites itself.  Partials merge on read; a late
    trade simply adds to its windows, and no window state is held between batches.
    """
    output = output or work_path(spark, "sliding_trade_stats")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("trade_type").isNull()).write.mode("overwrite").parquet(f"{output}/null_type/batch={batch_id}")
        sliding_stats(batch, size, slide).write.mode("overwrite").parquet(f"{output}/partials/batch={batch_id}")
        batch.unpersist()

    run_foreach_batch(trade_stream(spark, data_dir), per_batch, f"{output}/_checkpoint")
    return merge_sliding_partials(spark.read.parquet(f"{output}/partials"))


def merge_sliding_partials(partials: DataFrame) -> DataFrame:
    keys = ["ticker", "trade_type", "window_start"]
    merged = partials.groupBy(*keys).agg(F.sum("trades").alias("trades"), F.sum("price_sum").alias("price_sum"),
                                         F.min("min_price").alias("min_price"))
    return merged.select(*keys, "trades", "price_sum", "min_price", (F.col("price_sum") / F.col("trades")).alias("avg_price"))


def welch(n1: float, m1: float, v1: float, n2: float, m2: float, v2: float) -> tuple[float, float, float]:
    """Welch's t statistic, its degrees of freedom and the two-sided p-value."""
    if n1 < 2 or n2 < 2:
        return float("nan"), float("nan"), float("nan")
    se2 = v1 / n1 + v2 / n2
    if se2 <= 0:
        return float("nan"), float("nan"), float("nan")
    t = (m1 - m2) / math.sqrt(se2)
    dof = se2 ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1))
    return t, dof, t_two_sided_p(t, dof)


def streaming_ab_test(spark: SparkSession, data_dir: str, group_a: str = "ASK", group_b: str = "BID",
                      alpha: float = 0.05, max_batches: int = 100, max_files_per_trigger: int | None = None,
                      output: str | None = None) -> DataFrame:
    """Running Welch t-test of trade prices between two trade types over the stream.

    Spark keeps per-group count, sum and sum of squares as aggregation state; after every
    micro-batch the two-row state gives the test, and the query stops at p < ``alpha`` or after
    ``max_batches`` batches.  One row per batch: the running test result.  A test that has stopped stays so when the
    job is started again with the same ``output``.
    """
    output = output or work_path(spark, "streaming_ab_test")
    earlier = read_batches(spark, f"{output}/tests", SCHEMA)
    if not earlier.where("stopped").isEmpty():
        return earlier.drop("batch")
    trades = trade_stream(spark, data_dir, max_files_per_trigger)
    groups = trades.where(F.upper("trade_type").isin(group_a, group_b)).select(
        F.upper("trade_type").alias("grp"), F.col("price").cast("double").alias("x"))
    state = groups.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") ** 2).alias("ss"))
    results: list[tuple] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if results and results[-1][-1]:
            return  # the test already stopped
        stats = {r["grp"]: (r["n"], r["s"], r["ss"]) for r in batch.collect()}  # at most two rows
        def moments(g):
            n, s, ss = stats.get(g, (0, 0.0, 0.0))
            mean = s / n if n else float("nan")
            var = (ss - n * mean * mean) / (n - 1) if n > 1 else float("nan")
            return n, mean, var
        na, ma, va = moments(group_a)
        nb, mb, vb = moments(group_b)
        t, dof, p = welch(na, ma, va, nb, mb, vb)
        done = (not math.isnan(p) and p < alpha) or batch_id + 1 >= max_batches
        row = (int(batch_id), int(na), float(ma), int(nb), float(mb), float(t), float(dof), float(p), bool(done))
        batch.sparkSession.createDataFrame([row], SCHEMA).write.mode("overwrite").parquet(f"{output}/tests/batch={batch_id}")
        results.append(row)

    run_foreach_batch(state, per_batch, f"{output}/_checkpoint", "complete", finished=lambda: bool(results) and results[-1][-1])
    return read_batches(spark, f"{output}/tests", SCHEMA).drop("batch")


SCHEMA = ("batch_id long, n_a long, mean_a double, n_b long, mean_b double, t double, dof double, "
          "p_value double, stopped boolean")


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

SLIDING_TRADE_STATS_SQL = """
WITH d AS (SELECT DISTINCT trade_type, ticker, price, size, trade_ts FROM trades WHERE trade_type IS NOT NULL),
k AS (SELECT ticker, upper(trade_type) AS trade_type, price,
             CAST(floor(epoch_us(trade_ts) / 1000000) * 1000000 AS BIGINT) - j * 1000000 AS ws FROM d, range(0, 5) t(j))
SELECT ticker, trade_type, make_timestamp(ws) AS window_start, count(*) AS trades, sum(price) AS price_sum,
       min(price) AS min_price, sum(price) / count(*) AS avg_price FROM k GROUP BY ticker, trade_type, ws"""
