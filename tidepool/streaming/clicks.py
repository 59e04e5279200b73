"""Click-stream jobs: page views, sessions, session summaries and frequent URL sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.operators.sessions import session_summary, sessionize
from tidepool.session import work_path
from tidepool.sources.records import read_avro, write_avro
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.sinks import land

CLICK_COLUMNS = ["ip", "ts_ms", "url", "referrer", "useragent", "session_id"]
# Clicks arrive up to an hour late; copies of a delivery are dropped within this delay.
LATENESS = "2 hours"


def landed_clicks(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Stream the click log into a landed table, each exact duplicate row once.

    The file sink and the checkpoint make the landing exactly-once across restarts; later
    batch steps read the landed table, so their results never depend on batch boundaries.
    """
    stream = stream_table(spark, data_dir, "click_log")
    land(stream.dropDuplicates(CLICK_COLUMNS), f"{output}/clicks", f"{output}/_checkpoint")
    return spark.read.parquet(f"{output}/clicks")


def sessionize_click_stream(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000,
                            output: str | None = None) -> DataFrame:
    """Session number per client address: +1 when a click comes strictly more than ``gap_ms`` later."""
    clicks = landed_clicks(spark, data_dir, output or work_path(spark, "click_sessions"))
    s = sessionize(clicks, "ip", "ts_ms", gap_ms, tiebreak=["url"])
    return s.select("ip", "ts_ms", "url", "session")


def expiring_sessions(stream: DataFrame, timeout_ms: int = 10_000, lateness: str = LATENESS) -> DataFrame:
    """Per-client sessions from a click stream, emitted once each session has expired.

    Native event-time session windows: a session closes when no click follows within
    ``timeout_ms``; in append mode Spark emits it when the watermark (latest click time minus
    ``lateness``) passes its end, so late clicks inside the lateness still join their session.
    State holds only sessions that can still change.
    """
    ev = (stream.withColumn("event_time", F.timestamp_millis("ts_ms"))
          .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(CLICK_COLUMNS))
    # The window gap is exclusive at its end; one extra millisecond keeps a click exactly
    # ``timeout_ms`` after the previous one in the same session.
    win = F.session_window("event_time", f"{timeout_ms + 1} milliseconds")
    return ev.groupBy("ip", win).agg(F.min("ts_ms").alias("start_ms"), (F.max("ts_ms") - F.min("ts_ms")).alias("duration_ms"),
                                     F.count(F.lit(1)).alias("events")).select("ip", "start_ms", "duration_ms", "events")


def session_summaries(spark: SparkSession, data_dir: str, timeout_ms: int = 10_000,
                      output: str | None = None) -> DataFrame:
    """Per client session with an inactivity timeout: start, duration and number of clicks.

    Sessions are emitted early by a stream, in ``expired`` under ``output``, as they expire.  The result is
    taken from all landed clicks, so clicks that came too late for the stream count as well.
    """
    output = output or work_path(spark, "session_summaries")
    expired = expiring_sessions(stream_table(spark, data_dir, "click_log"), timeout_ms)
    land(expired, f"{output}/expired", f"{output}/_checkpoint_sessions")
    clicks = landed_clicks(spark, data_dir, output)
    return session_summary(sessionize(clicks, "ip", "ts_ms", timeout_ms), "ip", "ts_ms").select("ip", "start_ms", "duration_ms", "events")


def click_sequence_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.5, max_length: int = 5,
                            gap_ms: int = 1_800_000) -> DataFrame:
    """Frequent ordered URL sequences within sessions (PrefixSpan over per-session URL lists)."""
    from pyspark.ml.fpm import PrefixSpan
    clicks = read_table(spark, data_dir, "click_log").dropDuplicates(CLICK_COLUMNS)
    s = sessionize(clicks, "ip", "ts_ms", gap_ms, tiebreak=["url"])
    seqs = s.groupBy("ip", "session").agg(
        F.array_sort(F.collect_list(F.struct("ts_ms", "url"))).alias("clicks"))
    seqs = seqs.select(F.transform("clicks", lambda c: F.array(c["url"])).alias("sequence"))
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_length, sequenceCol="sequence")
    patterns = ps.findFrequentSequentialPatterns(seqs)
    return patterns.select(F.flatten("sequence").alias("pattern"), F.col("freq").cast("long"))


WRITER_SCHEMA = {
    "type": "record", "name": "LogLine", "namespace": "clicks",
    "fields": [
        {"name": "ip", "type": "string"},
        {"name": "timestamp", "type": "long"},
        {"name": "url", "type": "string"},
        {"name": "referrer", "type": "string"},
        {"name": "useragent", "type": "string"},
        {"name": "sessionid", "type": ["null", "int"], "default": None},
    ],
}

READER_SCHEMA = {
    "type": "record", "name": "LogLine", "namespace": "clicks",
    "fields": [
        {"name": "ip", "type": "string"},
        {"name": "ts_ms", "type": "long", "aliases": ["timestamp"]},
        {"name": "url", "type": "string"},
        {"name": "referrer", "type": "string"},
        {"name": "session_id", "type": ["null", "int"], "default": None, "aliases": ["sessionid"]},
        {"name": "campaign", "type": "string", "default": ""},
    ],
}


def click_schema_evolution(spark: SparkSession, data_dir: str, output: str | None = None,
                           reader_schema: dict | None = None) -> DataFrame:
    """Write clicks under the producer's schema and read them through a newer reader schema."""
    clicks = read_table(spark, data_dir, "click_log")
    as_written = clicks.select("ip", F.col("ts_ms").alias("timestamp"), "url", "referrer", "useragent",
                               F.col("session_id").alias("sessionid"))
    output = output or work_path(spark, "click_records")
    write_avro(as_written, output, WRITER_SCHEMA)
    back = read_avro(spark, output, reader_schema or READER_SCHEMA)
    return back.select("ip", "ts_ms", "url", "referrer", "session_id", "campaign")


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

CLICK_SESSIONS_SQL = """
d AS (SELECT DISTINCT ip, ts_ms, url, referrer, useragent, session_id FROM click_log),
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY ip ORDER BY ts_ms, url) > {gap} THEN 1 ELSE 0 END AS brk FROM d),
s AS (SELECT *, CAST(sum(brk) OVER (PARTITION BY ip ORDER BY ts_ms, url ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session FROM g)"""

SESSIONIZE_CLICK_STREAM_SQL = "WITH " + CLICK_SESSIONS_SQL.format(gap=1800000) + " SELECT ip, ts_ms, url, session FROM s"

SESSION_SUMMARIES_SQL = ("WITH " + CLICK_SESSIONS_SQL.format(gap=10000) +
                         " SELECT ip, min(ts_ms) AS start_ms, max(ts_ms) - min(ts_ms) AS duration_ms, count(*) AS events"
                         " FROM s GROUP BY ip, session")

CLICK_SCHEMA_EVOLUTION_SQL = "SELECT ip, ts_ms, url, referrer, session_id, '' AS campaign FROM click_log"
