"""Web server log and page-view jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.logs import access_field, access_parsed, access_time
from tidepool.operators.writers import write_partitioned
from tidepool.session import ensure_utc, work_path
from tidepool.sources.tables import read_table


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "access_lines", ["line"])


def access_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unparsed lines share the null key."""
    line = F.col("line")
    user = access_field(line, "user")
    named = access_parsed(line) & (F.lower(user) != "-")
    b = access_field(line, "bytes")
    rows = access_lines(spark, data_dir).select(
        F.when(named, access_field(line, "ip")).alias("ip"),
        F.when(named, user).alias("user"),
        F.when(named, access_field(line, "request")).alias("request"),
        F.coalesce(F.when(b != "-", b.try_cast("long")), F.lit(0)).alias("bytes"))
    return rows.groupBy("ip", "user", "request").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")) \
        .select("ip", "user", "request", "requests", "bytes")


def parse_access(lines: DataFrame) -> DataFrame:
    """Typed columns for every line; ``parsed`` tells whether the line matched the format."""
    line = F.col("line")
    user = access_field(line, "user")
    request = access_field(line, "request")
    parts = F.split(request, " ", -1)
    three = F.size(parts) == 3
    b = access_field(line, "bytes")
    ref = access_field(line, "referrer")
    return lines.select(
        line, access_parsed(line).alias("parsed"),
        access_field(line, "ip").alias("ip"),
        F.when(user != "-", F.regexp_replace(user, r'^"(.*)"$', "$1")).alias("user"),
        access_time(line).alias("requested_at"),
        F.when(three, parts[0]).alias("method"), F.when(three, parts[1]).alias("path"),
        F.when(three, parts[2]).alias("protocol"),
        access_field(line, "status").cast("int").alias("status"),
        F.when(b != "-", b.try_cast("long")).alias("bytes"),
        F.when(ref != "-", ref).alias("referrer"),
        access_field(line, "agent").alias("agent"))


PARSED_COLUMNS = ["ip", "user", "requested_at", "method", "path", "protocol", "status", "bytes", "referrer", "agent"]


def parse_access_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed rows for parsed lines (written as a table); unparsed lines go to a quarantine folder."""
    parsed = parse_access(access_lines(spark, data_dir)).persist()
    output = output or work_path(spark, "access_log")
    parsed.where(~F.col("parsed")).select("line").write.parquet(f"{output}/quarantine")
    parsed.where(F.col("parsed")).select(*PARSED_COLUMNS).write.parquet(f"{output}/table")
    parsed.unpersist()
    return spark.read.parquet(f"{output}/table")


def load_log_partitions(spark: SparkSession, data_dir: str, table: str | None = None, loads: int = 1) -> DataFrame:
    """Append raw log lines into one folder per UTC date and list the partitions with line counts.

    Appends never overwrite: each load adds new files to the date folders.
    """
    line = F.col("line")
    dated = access_lines(spark, data_dir).select(line, F.to_date(access_time(line)).alias("dt"))
    table = table or work_path(spark, "log_table")
    for _ in range(loads):
        # A busy day is split over several tasks and files rather than written by one task.
        write_partitioned(dated, ["dt"], table, mode="append")
    back = spark.read.parquet(table)
    return back.groupBy(F.col("dt").cast("date").alias("dt")).agg(F.count(F.lit(1)).alias("line_count"))


def pageview_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Views per URL, exported as a table; the job fails unless views add up to the input rows.

    The check compares the input row count (answered from Parquet metadata, no data read) with
    the sum over the exported table, which has one row per URL.
    """
    clicks = read_table(spark, data_dir, "click_log", ["url"], spread=False)
    counts = clicks.groupBy("url").agg(F.count(F.lit(1)).alias("pageviews"))
    output = output or work_path(spark, "pageviews")
    counts.write.parquet(output)
    exported = spark.read.parquet(output)
    rows = clicks.count()
    views = exported.agg(F.sum("pageviews")).first()[0] or 0
    if rows == 0 or views != rows:
        raise RuntimeError(f"page views {views} do not add up to the {rows} input rows")
    return exported


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

ACCESS_PATTERN_SQL = r'^([0-9.]+) (\S+) (\S+) \[([^\]]*?[+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"'

ACCESS_LOG_STATS_SQL = f"""
WITH p AS (SELECT line, regexp_matches(line, '{ACCESS_PATTERN_SQL}') AS ok FROM access_lines),
k AS (SELECT CASE WHEN ok AND lower(regexp_extract(line, '{ACCESS_PATTERN_SQL}', 3)) <> '-' THEN true ELSE false END AS named,
             line, ok FROM p)
SELECT CASE WHEN named THEN regexp_extract(line, '{ACCESS_PATTERN_SQL}', 1) END AS ip,
       CASE WHEN named THEN regexp_extract(line, '{ACCESS_PATTERN_SQL}', 3) END AS "user",
       CASE WHEN named THEN regexp_extract(line, '{ACCESS_PATTERN_SQL}', 5) END AS request,
       count(*) AS requests,
       sum(CASE WHEN ok AND regexp_extract(line, '{ACCESS_PATTERN_SQL}', 7) <> '-'
                THEN TRY_CAST(regexp_extract(line, '{ACCESS_PATTERN_SQL}', 7) AS BIGINT) ELSE 0 END) AS bytes
FROM k GROUP BY 1, 2, 3"""

PAGEVIEW_COUNTS_SQL = "SELECT url, count(*) AS pageviews FROM click_log GROUP BY url"

LOAD_LOG_PARTITIONS_SQL = f"""
SELECT CAST(timezone('UTC', try_strptime(CASE WHEN regexp_matches(line, '{ACCESS_PATTERN_SQL}')
                 THEN regexp_extract(line, '{ACCESS_PATTERN_SQL}', 4) END, '%d/%b/%Y:%H:%M:%S %z')) AS DATE) AS dt,
       count(*) AS line_count
FROM access_lines GROUP BY 1"""

PARSE_ACCESS_LOG_SQL = f"""
WITH p AS (SELECT line FROM access_lines WHERE regexp_matches(line, '{ACCESS_PATTERN_SQL}')),
f AS (SELECT regexp_extract(line, '{ACCESS_PATTERN_SQL}', 1) AS ip, regexp_extract(line, '{ACCESS_PATTERN_SQL}', 3) AS u,
             regexp_extract(line, '{ACCESS_PATTERN_SQL}', 4) AS t, regexp_extract(line, '{ACCESS_PATTERN_SQL}', 5) AS request,
             regexp_extract(line, '{ACCESS_PATTERN_SQL}', 6) AS status, regexp_extract(line, '{ACCESS_PATTERN_SQL}', 7) AS b,
             regexp_extract(line, '{ACCESS_PATTERN_SQL}', 8) AS referrer, regexp_extract(line, '{ACCESS_PATTERN_SQL}', 9) AS agent
      FROM p),
s AS (SELECT *, string_split(request, ' ') AS parts FROM f)
SELECT ip, CASE WHEN u <> '-' THEN regexp_replace(u, '^"(.*)"$', '\\1') END AS "user",
       timezone('UTC', try_strptime(t, '%d/%b/%Y:%H:%M:%S %z')) AS requested_at,
       CASE WHEN len(parts) = 3 THEN parts[1] END AS method, CASE WHEN len(parts) = 3 THEN parts[2] END AS path,
       CASE WHEN len(parts) = 3 THEN parts[3] END AS protocol, CAST(status AS INTEGER) AS status,
       CASE WHEN b <> '-' THEN TRY_CAST(b AS BIGINT) END AS bytes, CASE WHEN referrer <> '-' THEN referrer END AS referrer, agent
FROM s"""
