"""Listening-log jobs: per-track statistics, top tracks and co-played track sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.functions.logs import LISTEN_FIELDS, listen_fields, listen_valid
from tidepool.operators.counters import observe_counters
from tidepool.session import work_path
from tidepool.sources.tables import read_table


PLAYED = "scrobbles > 0 OR radio > 0"


def valid_listens(lines: DataFrame) -> DataFrame:
    """Typed ``user_id, track_id, scrobbles, radio, skips`` rows; rejected lines are counted."""
    fields = listen_fields(F.col("line"))
    counted, _ = observe_counters(lines, "listen_lines", rejected=~listen_valid(fields))
    parsed = counted.select(fields.alias("f")).where(listen_valid(F.col("f")))
    return parsed.select(*[F.col("f")[i].cast("long").alias(name) for i, name in enumerate(LISTEN_FIELDS)])


def listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_listens(read_table(spark, data_dir, "listen_lines", ["line"]))


def track_stats(listen_rows: DataFrame) -> DataFrame:
    """Per track: distinct listeners (scrobbled or radio-played), plays, scrobbles, radio plays, skips.

    One shuffle on track_id; the distinct-listener count is computed by Spark's two-level
    distinct aggregation, so a hot user or track is de-duplicated before it is counted.
    A total that doesn't fit 64 bits is null.
    """
    return listen_rows.groupBy("track_id").agg(
        F.countDistinct(F.when(F.expr(PLAYED), F.col("user_id"))).alias("listeners"),
        F.try_add(F.try_sum("scrobbles"), F.try_sum("radio")).alias("plays"),
        F.try_sum("scrobbles").alias("scrobbles"),
        F.try_sum("radio").alias("radio_plays"),
        F.try_sum("skips").alias("skips"))


def track_statistics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-track statistics from raw listening lines, written as a table and read back."""
    stats = track_stats(listens(spark, data_dir))
    output = output or work_path(spark, "track_statistics")
    stats.write.parquet(output)
    return spark.read.parquet(output)


def track_statistics_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_stats(listens(spark, data_dir))


def top_k_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played tracks (ties by track id); a top-k report, so the limit is the feature.

    Plays per track are aggregated first; Spark plans ``orderBy + limit`` as a per-task top-k
    followed by a merge of k rows per task.
    """
    plays = listens(spark, data_dir).groupBy("track_id").agg(F.try_add(F.try_sum("scrobbles"), F.try_sum("radio")).alias("plays"))
    top = plays.orderBy(F.col("plays").desc(), F.col("track_id")).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("track_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "track_id", "plays")


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per user: the distinct tracks the user played (scrobbles + radio > 0)."""
    rows = listens(spark, data_dir).where(PLAYED)
    return rows.groupBy("user_id").agg(F.array_sort(F.collect_set("track_id")).alias("items"))


def frequent_track_sets(spark: SparkSession, data_dir: str, min_support: float = 0.5) -> DataFrame:
    """Track sets contained in at least ``min_support`` of all baskets (FP-growth)."""
    from pyspark.ml.fpm import FPGrowth
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(baskets(spark, data_dir))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def track_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.5,
                            min_confidence: float = 0.6) -> DataFrame:
    """Association rules between co-played tracks with confidence, lift and support."""
    from pyspark.ml.fpm import FPGrowth
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets(spark, data_dir))
    return model.associationRules.select(F.array_sort("antecedent").alias("antecedent"), "consequent",
                                         "confidence", "lift", "support")


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

VALID_LISTENS_SQL = """
f AS (SELECT string_split_regex(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ' +') AS p FROM listen_lines),
listens AS (SELECT CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS track_id, CAST(p[3] AS BIGINT) AS scrobbles,
                   CAST(p[4] AS BIGINT) AS radio, CAST(p[5] AS BIGINT) AS skips
            FROM f WHERE len(p) = 5 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))"""

TRACK_STATISTICS_SQL = f"""WITH {VALID_LISTENS_SQL}
SELECT track_id, count(DISTINCT CASE WHEN scrobbles > 0 OR radio > 0 THEN user_id END) AS listeners,
       sum(scrobbles + radio) AS plays, sum(scrobbles) AS scrobbles, sum(radio) AS radio_plays, sum(skips) AS skips
FROM listens GROUP BY track_id"""

TOP_K_TRACKS_SQL = f"""WITH {VALID_LISTENS_SQL}, p AS (SELECT track_id, sum(scrobbles + radio) AS plays FROM listens GROUP BY track_id)
SELECT CAST(r AS INTEGER) AS rank, track_id, plays FROM (
  SELECT *, row_number() OVER (ORDER BY plays DESC, track_id) AS r FROM p) WHERE r <= 10"""
