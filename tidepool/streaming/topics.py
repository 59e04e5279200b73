"""Jobs over the replayed broker log ``topic_messages``.

A record is identified by (topic, msg_partition, msg_offset); redelivered copies are exact
duplicates.  Stream jobs drop copies within a watermark, so their state stays bounded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.markets import market_fields
from tidepool.session import ensure_utc, work_path
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.sinks import batch_table_writer, land, latest_per_key, run_foreach_batch
from tidepool.streaming.words import RECORD_KEY, topic_stream

log = logging.getLogger(__name__)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "topic_messages")


def dedupe_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once, all columns unchanged (copies are identical)."""
    return topic_messages(spark, data_dir).dropDuplicates(RECORD_KEY)


def decode_markets(records: DataFrame) -> DataFrame:
    """Adds market, rate and good to non-null ``markets`` records."""
    market, rate, good = market_fields(F.col("msg_value"))
    return (records.where((F.col("topic") == "markets") & F.col("msg_value").isNotNull())
            .select("*", market.alias("market"), rate.alias("rate"), good.alias("good")))


def decode_market_messages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Good market records with their broker metadata; corrupt and unknown-market records are
    written to a quarantine folder with their metadata."""
    decoded = decode_markets(topic_messages(spark, data_dir).where(F.col("topic") == "markets")
                             .dropDuplicates(RECORD_KEY))
    output = output or work_path(spark, "market_messages")
    decoded.where(~F.col("good")).select("topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_ts") \
        .write.mode("overwrite").parquet(f"{output}/quarantine")
    return decoded.where(F.col("good")).select("msg_partition", "msg_offset", "msg_ts", "market", "rate")


def market_batches(records: DataFrame) -> DataFrame:
    """Per market and 5-second window of producer time: mean rate, mean time, record count."""
    good = decode_markets(records).where(F.col("good"))
    win = F.window("msg_ts", "5 seconds")
    return good.groupBy("market", win.start.alias("window_start")).agg(
        F.avg("rate").alias("rate"), F.sum(F.unix_micros("msg_ts")).alias("micros_sum"),
        F.count(F.lit(1)).alias("messages"))


def _finish_batches(df: DataFrame) -> DataFrame:
    mean_time = F.timestamp_micros(F.floor(F.col("micros_sum").cast("decimal(38,0)") / F.col("messages")).cast("long"))
    return df.select("market", "window_start", "rate", mean_time.alias("mean_time"), "messages")


def market_batch_averages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per market and 5-second batch, mean rate and mean event time, appended per micro-batch.

    Every micro-batch appends its changed rows into a folder named by batch id, so a replayed
    batch overwrites itself instead of duplicating rows; readers take the newest row per key.
    """
    output = output or work_path(spark, "market_batches")
    stream = topic_stream(spark, data_dir, "markets")
    run_foreach_batch(market_batches(stream), batch_table_writer(f"{output}/table"), f"{output}/_checkpoint", "update")
    return _finish_batches(latest_per_key(spark.read.parquet(f"{output}/table"), ["market", "window_start"]))


def market_range_metrics(spark: SparkSession, data_dir: str, start: str = "2026-03-02 00:00:00",
                         end: str = "2026-03-05 23:59:59", batches: DataFrame | None = None) -> DataFrame:
    """Dashboard query over batch rows: per market, mean of batch rates and batch mean times in
    [start, end], the number of batches, and the latest batch time over all batches."""
    ensure_utc(spark)
    if batches is None:
        batches = _finish_batches(market_batches(topic_messages(spark, data_dir).dropDuplicates(RECORD_KEY)))
    in_range = F.col("mean_time").between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end)))
    # Times are averaged as exact decimal sums of microseconds: a double average of epoch
    # microseconds loses the last microsecond.
    agg = batches.groupBy("market").agg(
        F.avg(F.when(in_range, F.col("rate"))).alias("mean_rate"),
        F.sum(F.when(in_range, F.unix_micros("mean_time").cast("decimal(38,0)"))).alias("_mt"),
        F.max("mean_time").alias("latest_time"),
        F.count(F.when(in_range, F.lit(1))).alias("batches"))
    mean_time = F.timestamp_micros(F.floor(F.col("_mt") / F.col("batches")).cast("long"))
    return agg.where(F.col("batches") > 0).select("market", "mean_rate", mean_time.alias("mean_time"), "latest_time", "batches")


def mirror_topics(spark: SparkSession, data_dir: str, prefix: str = "mirror", output: str | None = None) -> DataFrame:
    """Copy every record to ``prefix.topic``, keeping partition, key, value and time.

    The target topics are a folder per topic written by the exactly-once file sink.
    """
    ensure_utc(spark)
    output = output or work_path(spark, "mirror_topics")
    stream = stream_table(spark, data_dir, "topic_messages")
    mirrored = stream.select(F.concat(F.lit(prefix + "."), F.col("topic")).alias("topic"),
                             "msg_partition", "msg_key", "msg_value", "msg_ts")
    land(mirrored, f"{output}/topics", f"{output}/_checkpoint", partition_by=["topic"])
    return spark.read.parquet(f"{output}/topics").select("topic", "msg_partition", "msg_key", "msg_value", "msg_ts")


def offset_progress(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-05 00:00:00") -> DataFrame:
    """Per topic partition: highest offset processed by ``cutoff``, resume point, log end and lag."""
    ensure_utc(spark)
    m = topic_messages(spark, data_dir)
    done = F.col("msg_ts") <= F.to_timestamp(F.lit(cutoff))
    agg = m.groupBy("topic", "msg_partition").agg(
        F.max(F.when(done, F.col("msg_offset"))).alias("committed_offset"),
        F.min("msg_offset").alias("_first"), F.max("msg_offset").alias("_last"))
    resume = F.coalesce(F.col("committed_offset") + 1, F.col("_first"))
    return agg.select("topic", "msg_partition", "committed_offset", resume.alias("resume_offset"),
                      (F.col("_last") + 1).alias("log_end_offset"),
                      (F.col("_last") + 1 - resume).alias("lag"))


def land_feed_by_time(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land every record with a value exactly once as JSON lines in one folder per UTC minute."""
    ensure_utc(spark)
    output = output or work_path(spark, "feed")
    stream = (stream_table(spark, data_dir, "topic_messages").dropDuplicates(RECORD_KEY).where(F.col("msg_value").isNotNull()))
    ts = F.col("msg_ts")
    laid = stream.select(F.date_format(ts, "yyyy").alias("yyyy"), F.date_format(ts, "MM").alias("MM"),
                         F.date_format(ts, "dd").alias("dd"), F.date_format(ts, "HH").alias("HH"),
                         F.date_format(ts, "mm").alias("mi"), "topic", "msg_partition", "msg_offset", "msg_value")
    land(laid, f"{output}/landed", f"{output}/_checkpoint", fmt="json", partition_by=["yyyy", "MM", "dd", "HH", "mi"])
    back = spark.read.schema("topic string, msg_partition int, msg_offset long, msg_value string, "
                             "yyyy string, MM string, dd string, HH string, mi string").json(f"{output}/landed")
    path = F.concat_ws("/", F.lpad("yyyy", 4, "0"), F.lpad("MM", 2, "0"), F.lpad("dd", 2, "0"),
                       F.lpad("HH", 2, "0"), F.lpad("mi", 2, "0"))
    return back.select(path.alias("minute_path"), "topic", "msg_partition", "msg_offset", "msg_value")


def fan_out_feed(spark: SparkSession, data_dir: str, output: str | None = None,
                 optional_sink=None, publish=None) -> DataFrame:
    """Copy the stream to a required file sink, and to a topic, a log and ``optional_sink`` as far as these work.

    All sinks are written from one ``foreachBatch`` keyed by batch id (a replay rewrites the same folders).
    ``publish(records, batch_id)`` sends the records to a broker; by default they go to a folder with the topic's columns.  A sink that
    fails is logged and recorded in ``sink_failures``; only a failure of the file sink stops the feed.
    """
    ensure_utc(spark)
    output = output or work_path(spark, "fan_out")
    stream = (stream_table(spark, data_dir, "topic_messages").dropDuplicates(RECORD_KEY).where(F.col("msg_value").isNotNull())
              .select("topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_ts"))

    def to_folder(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{output}/topic_sink/batch={batch_id}")

    def to_topic(batch: DataFrame, batch_id: int) -> None:
        (publish or to_folder)(batch.select(F.concat(F.lit("fanout."), "topic").alias("topic"), "msg_partition", "msg_key", "msg_value", "msg_ts"), batch_id)

    def to_log(batch: DataFrame, batch_id: int) -> None:
        log.info("fan-out batch %s: %s records", batch_id, batch.count())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select("topic", "msg_partition", "msg_offset", "msg_value") \
            .write.mode("overwrite").parquet(f"{output}/files/batch={batch_id}")
        failures = []
        for name, sink in (("topic", to_topic), ("log", to_log), ("optional", optional_sink)):
            try:
                if sink:
                    sink(batch, batch_id)
            except Exception as exc:  # whatever a sink raises, the others go on
                log.warning("%s sink failed in batch %s: %s", name, batch_id, exc)
                failures.append((batch_id, name, str(exc)[:1000]))
        if failures:
            batch.sparkSession.createDataFrame(failures, "batch_id long, sink string, error string") \
                .write.mode("overwrite").parquet(f"{output}/sink_failures/batch={batch_id}")
        batch.unpersist()

    run_foreach_batch(stream, per_batch, f"{output}/_checkpoint")
    return spark.read.parquet(f"{output}/files").select("topic", "msg_partition", "msg_offset", "msg_value")


def ticker_name_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current company name per ticker from the changelog topic; deletions (null) remove it."""
    log_ = topic_messages(spark, data_dir).where((F.col("topic") == "ticker_names") & F.col("msg_key").isNotNull())
    latest = log_.groupBy(F.col("msg_key").alias("ticker")).agg(
        F.max_by(F.struct("msg_value", "msg_ts"), F.struct("msg_ts", "msg_offset")).alias("r"))
    return latest.where(F.col("r.msg_value").isNotNull()).select(
        "ticker", F.col("r.msg_value").alias("name"), F.col("r.msg_ts").alias("updated_at"))


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

DEDUPE_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, msg_value, make_timestamp(epoch_us(msg_ts)) AS msg_ts FROM topic_messages"""

GOOD_MARKETS_SQL = """
m AS (SELECT DISTINCT msg_partition, msg_offset, msg_value, make_timestamp(epoch_us(msg_ts)) AS msg_ts FROM topic_messages
      WHERE topic = 'markets' AND msg_value IS NOT NULL),
good AS (SELECT msg_partition, msg_offset, msg_ts, json_extract_string(msg_value, '$.type') AS market,
                CAST(json_extract(msg_value, '$.value') AS DOUBLE) AS rate
         FROM m WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
           AND json_type(msg_value, '$.type') = 'VARCHAR'
           AND json_type(msg_value, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           AND json_extract_string(msg_value, '$.type') IN ('africa', 'asia', 'europe', 'north_america', 'oceania', 'south_america'))"""

DECODE_MARKET_MESSAGES_SQL = f"WITH {GOOD_MARKETS_SQL} SELECT msg_partition, msg_offset, msg_ts, market, rate FROM good"

MARKET_BATCH_AVERAGES_SQL = f"""WITH {GOOD_MARKETS_SQL}
SELECT market, make_timestamp(CAST(floor(epoch_us(msg_ts) / 5000000) * 5000000 AS BIGINT)) AS window_start,
       avg(rate) AS rate, make_timestamp(CAST(sum(CAST(epoch_us(msg_ts) AS HUGEINT)) // count(*) AS BIGINT)) AS mean_time,
       count(*) AS messages
FROM good GROUP BY 1, 2"""

OFFSET_PROGRESS_SQL = """
WITH a AS (SELECT topic, msg_partition,
                  max(msg_offset) FILTER (WHERE msg_ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00') AS committed_offset,
                  min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
           FROM topic_messages GROUP BY topic, msg_partition)
SELECT topic, msg_partition, committed_offset, coalesce(committed_offset + 1, first_offset) AS resume_offset,
       last_offset + 1 AS log_end_offset, last_offset + 1 - coalesce(committed_offset + 1, first_offset) AS lag FROM a"""

MIRROR_TOPICS_SQL = """
SELECT 'mirror.' || topic AS topic, msg_partition, msg_key, msg_value, make_timestamp(epoch_us(msg_ts)) AS msg_ts FROM topic_messages"""

TICKER_NAME_SNAPSHOT_SQL = """
WITH r AS (SELECT msg_key AS ticker, msg_value AS name, make_timestamp(epoch_us(msg_ts)) AS updated_at,
                  row_number() OVER (PARTITION BY msg_key ORDER BY msg_ts DESC, msg_offset DESC) AS rn
           FROM topic_messages WHERE topic = 'ticker_names' AND msg_key IS NOT NULL)
SELECT ticker, name, updated_at FROM r WHERE rn = 1 AND name IS NOT NULL"""

FAN_OUT_FEED_SQL = """
SELECT DISTINCT topic, msg_partition, msg_offset, msg_value FROM topic_messages WHERE msg_value IS NOT NULL"""

LAND_FEED_BY_TIME_SQL = """
SELECT DISTINCT strftime(make_timestamp(epoch_us(msg_ts)), '%Y/%m/%d/%H/%M') AS minute_path, topic, msg_partition, msg_offset, msg_value
FROM topic_messages WHERE msg_value IS NOT NULL"""

MARKET_RANGE_METRICS_SQL = f"""WITH {GOOD_MARKETS_SQL},
b AS (SELECT market, avg(rate) AS rate, make_timestamp(CAST(sum(CAST(epoch_us(msg_ts) AS HUGEINT)) // count(*) AS BIGINT)) AS mean_time
      FROM good GROUP BY market, floor(epoch_us(msg_ts) / 5000000)),
r AS (SELECT *, mean_time BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-05 23:59:59' AS in_range FROM b)
SELECT market, avg(rate) FILTER (WHERE in_range) AS mean_rate,
       make_timestamp(CAST(sum(CAST(epoch_us(mean_time) AS HUGEINT)) FILTER (WHERE in_range) // count(*) FILTER (WHERE in_range) AS BIGINT)) AS mean_time,
       max(mean_time) AS latest_time, count(*) FILTER (WHERE in_range) AS batches
FROM r GROUP BY market HAVING count(*) FILTER (WHERE in_range) > 0"""
