"""Batch jobs over the trades table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.sources.tables import read_table
from tidepool.streaming.topics import ticker_name_snapshot, topic_messages


def ticker_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per ticker from trades, the price feed and the company names; a feed price goes before a trade's.

    Each source is reduced to a row per ticker before they meet.  Repeated trade rows count once.
    """
    trades = read_table(spark, data_dir, "trades").distinct().where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("size").alias("volume"),
        F.max_by("price", F.struct("trade_ts", "price")).alias("trade_price"))
    feed = topic_messages(spark, data_dir).where(
        (F.col("topic") == "prices") & F.col("msg_key").isNotNull() & F.col("msg_value").rlike(r"\A[0-9]+\z")).groupBy(
        F.col("msg_key").alias("ticker")).agg(
        F.max_by("msg_value", F.struct("msg_ts", "msg_offset", "msg_partition")).cast("double").alias("feed_price"))
    names = ticker_name_snapshot(spark, data_dir).select("ticker", "name")
    source = F.when(F.col("feed_price").isNotNull(), "feed").when(F.col("trade_price").isNotNull(), "trade")
    return trades.join(feed, "ticker", "full").join(names, "ticker", "full").select(
        "ticker", "name", F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("volume", F.lit(0)).alias("volume"),
        F.coalesce("feed_price", "trade_price").alias("last_price"), source.alias("price_source"))


def ticker_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index tickers by trade count (most frequent = 0, ties by ticker) and one-hot encode them.

    The ranking runs over the per-ticker counts, one row per ticker.  The one-hot vector has
    one slot per ticker but the last, as in dropping the last category.
    """
    counts = read_table(spark, data_dir, "trades", ["ticker"]).groupBy("ticker").agg(F.count(F.lit(1)).alias("trades"))
    w = Window.orderBy(F.col("trades").desc(), F.col("ticker"))
    indexed = counts.select("ticker", "trades", (F.row_number().over(w) - 1).cast("int").alias("ticker_index"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    one_hot = F.transform(F.sequence(F.lit(0), F.col("_n") - 2),
                          lambda i: F.when(i == F.col("ticker_index"), 1.0).otherwise(0.0))
    return indexed.select("ticker", "trades", "ticker_index",
                          F.when(F.col("_n") > 1, one_hot).otherwise(F.array().cast("array<double>")).alias("one_hot"))


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

TICKER_FREQUENCY_INDEX_SQL = """
WITH c AS (SELECT ticker, count(*) AS trades FROM trades GROUP BY ticker),
i AS (SELECT ticker, trades, CAST(row_number() OVER (ORDER BY trades DESC, ticker) - 1 AS INTEGER) AS ticker_index,
             count(*) OVER () AS n FROM c)
SELECT ticker, trades, ticker_index,
       list_transform(range(0, n - 1), lambda x: CASE WHEN x = ticker_index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot FROM i"""
