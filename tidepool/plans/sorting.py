"""Sort benchmark jobs over 100-byte records: total-order sort, validation and checksums."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.session import ship_library, work_path
from tidepool.sources.fixed_records import read_fixed_records, write_partition_files
from tidepool.sources.tables import read_table

log = logging.getLogger(__name__)


def record_crc(key: str = "rec_key", value: str = "rec_value"):
    """CRC-32 (IEEE) of key bytes followed by value bytes, as an unsigned number (JVM built-in)."""
    return F.crc32(F.concat(F.col(key), F.col(value)))


def checksum(df: DataFrame, key: str = "rec_key", value: str = "rec_value") -> DataFrame:
    """Row count and the order-independent sum of per-record CRC-32 (exact, as decimal)."""
    return df.agg(F.count(F.lit(1)).alias("records"),
                  F.coalesce(F.sum(record_crc(key, value).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
                  .cast("decimal(38,0)").alias("checksum"))


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    return checksum(read_table(spark, data_dir, "sort_records"))


def sort_records(records: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Range-partition records by (key, value), sort each partition and write fixed-length files.

    Spark samples the keys to pick the range boundaries; the files in name order
    form the total order.  The files are the only materialisation: per-file record counts
    (one row per file) give each file's starting position, and the returned rows are read
    back from the files, so positions describe exactly what was written.
    """
    spark = records.sparkSession
    ship_library(spark)
    order = [F.col("rec_key"), F.col("rec_value")]
    ranged = records.repartitionByRange(partitions, *order) if partitions else records.repartitionByRange(*order)
    counts = write_partition_files(ranged.sortWithinPartitions(*order), folder).collect()  # one row per file
    before, offsets = 0, []
    for row in sorted(counts, key=lambda r: r["file"]):
        offsets.append((row["file"], before))
        before += row["records"]
    table = spark.createDataFrame(offsets, "file string, _before long")
    recs = read_fixed_records(spark, folder)
    return (recs.join(F.broadcast(table), "file")
            .select((F.col("_before") + F.col("idx") + 1).alias("position"), "rec_key", "rec_value"))


def total_order_sort(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    output = output or work_path(spark, "sorted_records")
    return sort_records(read_table(spark, data_dir, "sort_records"), output)


#: Records of a file that are compared in one task.
RUN_RECORDS = 1_000_000


def validate_sorted_files(spark: SparkSession, folder: str, run_records: int = RUN_RECORDS) -> tuple[DataFrame, DataFrame]:
    """Check order within and across fixed-record files and checksum their contents.

    Returns (summary row, one row per disorder with file, record index and kind).  Files are cut into runs of
    ``run_records`` records, so a file of any size is spread over tasks; the last key of each run is compared with the first of
    the next, in file-name order (one row per run).
    """
    recs = read_fixed_records(spark, folder).withColumn("run", F.floor(F.col("idx") / run_records))
    previous = F.lag("rec_key").over(Window.partitionBy("file", "run").orderBy("idx"))
    inside = recs.withColumn("prev", previous).where(F.col("rec_key") < F.col("prev")).select("file", "idx", F.lit("within file").alias("kind"))
    ends = recs.groupBy("file", "run").agg(F.min_by("rec_key", "idx").alias("first"), F.max_by("rec_key", "idx").alias("last"), F.min("idx").alias("idx"))
    in_order = Window.orderBy("file", "run")
    between = ends.select("*", F.lag("last").over(in_order).alias("prev"), F.lag("file").over(in_order).alias("prev_file")).where(F.col("first") < F.col("prev"))
    kind = F.when(F.col("file") == F.col("prev_file"), "within file").otherwise("across files")
    disorders = inside.unionByName(between.select("file", "idx", kind.alias("kind")))
    records, total = checksum(recs).first()
    summary = spark.createDataFrame([(records, disorders.count(), total)], "records long, misordered long, checksum decimal(38,0)")
    return summary, disorders


def validate_sort(spark: SparkSession, data_dir: str, folder: str | None = None, report: str | None = None) -> DataFrame:
    """Sort the records into files (unless a folder of sorted files is given) and validate them.

    Every disorder is written to ``report``, with its file and position.
    """
    if folder is None:
        folder = work_path(spark, "sorted_records")
        total_order_sort(spark, data_dir, folder)
    report = report or work_path(spark, "disorders")
    summary, disorders = validate_sorted_files(spark, folder)
    disorders.write.parquet(report)
    misordered = summary.first()["misordered"]
    if misordered:
        log.warning("%d disorders in %s, listed in %s", misordered, folder, report)
    return summary


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

TOTAL_ORDER_SORT_SQL = """
SELECT row_number() OVER (ORDER BY rec_key, rec_value) AS position, rec_key, rec_value FROM sort_records"""
