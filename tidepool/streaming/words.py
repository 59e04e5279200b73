"""Word counting over the ``sentences`` topic: running, windowed, blocklisted and seeded counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.text import single_space_words
from tidepool.session import ensure_utc, work_path
from tidepool.sources.tables import stream_table
from tidepool.streaming.sinks import batch_table_writer, latest_per_key, read_batches, run_foreach_batch

RECORD_KEY = ["topic", "msg_partition", "msg_offset"]


def topic_stream(spark: SparkSession, data_dir: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One topic of the replayed broker log, each (topic, partition, offset) once.

    There is no watermark: an older file may arrive after a newer one, and its records count.
    """
    ensure_utc(spark)
    s = stream_table(spark, data_dir, "topic_messages", max_files_per_trigger)
    return s.where(F.col("topic") == topic).dropDuplicates(RECORD_KEY)


def sentence_words(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("msg_value").isNotNull()).select(
        F.explode(single_space_words(F.col("msg_value"))).alias("word"), "msg_ts")


def _counts_job(spark: SparkSession, words: DataFrame, keys: list[str], job: str, output: str | None) -> DataFrame:
    output = output or work_path(spark, job)
    counts = words.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    run_foreach_batch(counts, batch_table_writer(f"{output}/updates"), f"{output}/_checkpoint", "update")
    return latest_per_key(spark.read.parquet(f"{output}/updates"), keys)


def running_word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word counts since the start of the stream.

    After each micro-batch the complete table is written to its own folder under ``output``/tables; the newest is returned.
    """
    output = output or work_path(spark, "running_word_count")
    counts = sentence_words(topic_stream(spark, data_dir, "sentences")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_foreach_batch(counts, batch_table_writer(f"{output}/tables"), f"{output}/_checkpoint", "complete")
    tables = read_batches(spark, f"{output}/tables", "word string, count long, batch int")
    return tables.where(F.col("batch") == F.lit(tables.agg(F.max("batch")).first()[0])).drop("batch")


def windowed_word_count(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 5,
                        output: str | None = None) -> DataFrame:
    """Word counts per sliding event-time window of ``size`` seconds every ``slide`` seconds."""
    words = sentence_words(topic_stream(spark, data_dir, "sentences"))
    win = F.window("msg_ts", f"{size} seconds", f"{slide} seconds")
    windowed = words.select(win.start.alias("window_start"), win.end.alias("window_end"), "word")
    out = _counts_job(spark, windowed, ["window_start", "window_end", "word"], "windowed_word_count", output)
    return out.select("window_start", "window_end", "word", "count")


def blocklist_word_count(spark: SparkSession, data_dir: str, blocklist: tuple[str, ...] = ("a", "b", "c"),
                         output: str | None = None) -> DataFrame:
    """Word counts without blocked words, plus one row (word null) counting the dropped words.

    The drop counter is ordinary aggregation state keyed by a null word, so it is saved in and
    restored from the checkpoint together with the counts.
    """
    words = sentence_words(topic_stream(spark, data_dir, "sentences"))
    marked = words.select(F.when(~F.col("word").isin(list(blocklist)), F.col("word")).alias("word"))
    counts = _counts_job(spark, marked, ["word"], "blocklist_word_count", output)
    none_dropped = spark.createDataFrame([(None, 0)], "word string, count long")
    return counts.unionByName(none_dropped).groupBy("word").agg(F.sum("count").alias("count"))


def seeded_running_count(spark: SparkSession, data_dir: str, initial: dict[str, int] | None = None,
                         output: str | None = None) -> DataFrame:
    """Running word counts that start from given initial counts (default hello = 1, world = 1)."""
    initial = initial if initial is not None else {"hello": 1, "world": 1}
    counted = running_word_count(spark, data_dir, output)
    seeds = spark.createDataFrame(list(initial.items()), "word string, seed long")
    joined = counted.join(F.broadcast(seeds), "word", "full")
    return joined.select("word", (F.coalesce("count", F.lit(0)) + F.coalesce("seed", F.lit(0))).cast("long").alias("count"))


def batch_word_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts computed inside each micro-batch by the DataFrame API and by SQL.

    Rows: batch_id, word, api_count, sql_count and batch_mean, the integer mean of the batch's
    counts (truncated).  Each batch is written to its own folder, so a replay is idempotent.
    """
    output = output or work_path(spark, "batch_word_counts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(single_space_words(F.col("msg_value"))).alias("word"))
        api = words.groupBy("word").agg(F.count(F.lit(1)).alias("api_count"))
        view = f"batch_words_{batch_id}"
        words.createOrReplaceTempView(view)
        sql = batch.sparkSession.sql(f"SELECT word, count(*) AS sql_count FROM {view} GROUP BY word")
        both = api.join(sql, "word", "full")
        # A scalar per batch: the mean of its word counts, truncated.
        mean = both.agg(F.floor(F.avg("api_count")).cast("long")).first()[0]
        both.select(F.lit(batch_id).cast("long").alias("batch_id"), "word", "api_count", "sql_count",
                    F.lit(mean).cast("long").alias("batch_mean")) \
            .write.mode("overwrite").parquet(f"{output}/batches/batch={batch_id}")

    stream = topic_stream(spark, data_dir, "sentences", max_files_per_trigger).where(F.col("msg_value").isNotNull())
    run_foreach_batch(stream, per_batch, f"{output}/_checkpoint")
    return spark.read.parquet(f"{output}/batches").drop("batch")


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

SENTENCE_WORDS_SQL = """
s AS (SELECT DISTINCT msg_partition, msg_offset, msg_value, msg_ts FROM topic_messages
      WHERE topic = 'sentences' AND msg_value IS NOT NULL),
w AS (SELECT unnest(string_split(msg_value, ' ')) AS word, msg_ts FROM s)"""

RUNNING_WORD_COUNT_SQL = f"WITH {SENTENCE_WORDS_SQL} SELECT word, count(*) AS count FROM w GROUP BY word"

BLOCKLIST_WORD_COUNT_SQL = f"""WITH {SENTENCE_WORDS_SQL}
SELECT word, CAST(sum(n) AS BIGINT) AS count
FROM (SELECT CASE WHEN word IN ('a', 'b', 'c') THEN NULL ELSE word END AS word, 1 AS n FROM w UNION ALL SELECT NULL, 0) GROUP BY word"""

SEEDED_RUNNING_COUNT_SQL = f"""WITH {SENTENCE_WORDS_SQL}, c AS (SELECT word, count(*) AS n FROM w GROUP BY word),
seed AS (SELECT * FROM (VALUES ('hello', 1), ('world', 1)) AS t(word, s))
SELECT coalesce(c.word, seed.word) AS word, CAST(coalesce(c.n, 0) + coalesce(seed.s, 0) AS BIGINT) AS count
FROM c FULL OUTER JOIN seed ON c.word = seed.word"""

WINDOWED_WORD_COUNT_SQL = f"""WITH {SENTENCE_WORDS_SQL},
k AS (SELECT word, CAST(floor(epoch_us(msg_ts) / 5000000) * 5000000 AS BIGINT) - j * 5000000 AS ws FROM w, range(0, 2) t(j))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, word, count(*) AS count FROM k GROUP BY ws, word"""
