"""Stream sources and sinks for brokers, folders and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.sources.tables import stream_folder

KAFKA_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_ts"]


def stream_from_topic(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
                      max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to broker topics (earliest, latest or a JSON of saved offsets), with a rate cap.

    Columns follow the replay layout used by the jobs, so every stream job runs unchanged.
    Needs the Kafka connector on the classpath.
    """
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topics).option("startingOffsets", starting))
    if max_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
    s = r.load()
    return s.select("topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                    F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                    F.col("timestamp").alias("msg_ts"))


def stream_from_directory(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest Parquet files as they land in a folder."""
    return stream_folder(spark, path, schema, max_files_per_trigger)


def to_topic_records(df: DataFrame, key: str | None, value_cols: list[str] | None = None, fmt: str = "json") -> DataFrame:
    """Shape rows as broker records: ``key`` and a text or JSON ``value``."""
    cols = value_cols or [c for c in df.columns if c != key and c != "topic"]
    value = F.to_json(F.struct(*cols)) if fmt == "json" else F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])
    out = [F.col(key).cast("string").alias("key") if key else F.lit(None).cast("string").alias("key"), value.alias("value")]
    if "topic" in df.columns:
        out.append(F.col("topic"))
    return df.select(*out)


def stream_to_topic(df: DataFrame, servers: str, topic: str | None, checkpoint: str, key: str | None = None):
    """Publish keyed records to a topic (or to each row's ``topic``).  Needs the Kafka connector."""
    w = (to_topic_records(df, key).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("checkpointLocation", checkpoint))
    if topic:
        w = w.option("topic", topic)
    return w.start()


def batch_average(stream: DataFrame, value: str, ts: str = "msg_ts", size: str = "10 seconds") -> DataFrame:
    """Integer mean (truncated) of the parseable integer values in each ``size`` window."""
    v = F.col(value).try_cast("long")
    win = F.window(ts, size)
    return (stream.where(v.isNotNull()).groupBy(win.start.alias("window_start"))
            .agg((F.sum(v) / F.count(F.lit(1))).cast("long").alias("mean")))


def tumbling_average(stream: DataFrame, key: str, value: str, ts: str, size: str = "10 seconds") -> DataFrame:
    """Floating-point mean of ``value`` per key and tumbling window of ``size``."""
    win = F.window(ts, size)
    return stream.groupBy(key, win.start.alias("window_start")).agg(
        (F.sum(value) / F.count(F.lit(1))).cast("double").alias("mean"), F.count(F.lit(1)).alias("n"))
