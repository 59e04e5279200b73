"""Price records joined to the ticker's company name as of the price's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.operators.as_of import as_of_join
from tidepool.session import ensure_utc, work_path
from tidepool.sources.tables import read_table
from tidepool.streaming.sinks import read_batches, run_foreach_batch
from tidepool.streaming.words import RECORD_KEY, topic_stream

PRICE_PATTERN = "^[+-]?[0-9]+$"


def name_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ticker_names`` changelog as a table: ticker, change time and offset, name (null deletes)."""
    m = read_table(spark, data_dir, "topic_messages")
    return (m.where((F.col("topic") == "ticker_names") & F.col("msg_key").isNotNull()).dropDuplicates(RECORD_KEY)
            .select(F.col("msg_key").alias("ticker"), "msg_ts", F.col("msg_offset").alias("c_off"),
                    F.col("msg_value").alias("name")))


def prices_as_of_names(prices: DataFrame, changelog: DataFrame) -> DataFrame:
    """Each price with the name that its ticker had at that time; null if it had none or the name was deleted."""
    p = prices.select(F.col("msg_key").alias("ticker"), "msg_ts", "msg_partition", "msg_offset", F.col("msg_value").cast("int").alias("price"))
    return as_of_join(p, changelog, "ticker", "msg_ts", "c_off", ["name"])


def valid_prices(records: DataFrame) -> DataFrame:
    return records.where(F.col("msg_value").isNotNull() & F.col("msg_value").rlike(PRICE_PATTERN) & F.col("msg_value").try_cast("int").isNotNull())


def price_with_current_name(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Price stream joined, batch by batch, to the changelog table as of each price's time."""
    ensure_utc(spark)
    output = output or work_path(spark, "named_prices")
    changelog = name_changelog(spark, data_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        prices_as_of_names(batch, changelog).write.mode("overwrite").parquet(f"{output}/rows/batch={batch_id}")

    run_foreach_batch(valid_prices(topic_stream(spark, data_dir, "prices")), per_batch, f"{output}/_checkpoint")
    rows = read_batches(spark, f"{output}/rows", "name string, ticker string, msg_ts timestamp, price int")
    return rows.select("name", "ticker", "msg_ts", "price")


def named_price_averages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mean price per company name over 10-second tumbling windows of the name-joined prices."""
    named = price_with_current_name(spark, data_dir, output).where(F.col("name").isNotNull())
    win = F.window("msg_ts", "10 seconds")
    return named.groupBy("name", win.start.alias("window_start")).agg(
        (F.sum("price") / F.count(F.lit(1))).cast("double").alias("avg_price"), F.count(F.lit(1)).alias("prices"))


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

NAMED_PRICES_SQL = """
p AS (SELECT DISTINCT msg_partition, msg_offset, msg_key AS ticker, msg_ts, CAST(msg_value AS INTEGER) AS price
      FROM topic_messages WHERE topic = 'prices' AND regexp_full_match(msg_value, '[+-]?[0-9]+') AND TRY_CAST(msg_value AS INTEGER) IS NOT NULL),
c AS (SELECT DISTINCT msg_key AS ticker, msg_ts AS c_ts, msg_offset AS c_off, msg_value AS name
      FROM topic_messages WHERE topic = 'ticker_names' AND msg_key IS NOT NULL),
j AS (SELECT p.*, c.name, row_number() OVER (PARTITION BY p.msg_partition, p.msg_offset ORDER BY c.c_ts DESC, c.c_off DESC) AS r
      FROM p LEFT JOIN c ON c.ticker = p.ticker AND c.c_ts <= p.msg_ts),
named AS (SELECT name, ticker, make_timestamp(epoch_us(msg_ts)) AS msg_ts, price FROM j WHERE r = 1)"""

PRICE_WITH_CURRENT_NAME_SQL = "WITH " + NAMED_PRICES_SQL + " SELECT name, ticker, msg_ts, price FROM named"

NAMED_PRICE_AVERAGES_SQL = ("WITH " + NAMED_PRICES_SQL + """
SELECT name, make_timestamp(CAST(floor(epoch_us(msg_ts) / 10000000) * 10000000 AS BIGINT)) AS window_start,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price, count(*) AS prices
FROM named WHERE name IS NOT NULL GROUP BY 1, 2""")
