"""Writers: delimited text, compressed copies, JSON lines, sequence files, packed files, tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Compression codec by file extension.
CODEC_BY_EXTENSION = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate", ".lz4": "lz4", ".snappy": "snappy", ".zst": "zstd"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists", header: bool = False) -> None:
    """Delimited text output; ``mode="overwrite"`` replaces an existing folder."""
    df.write.mode(mode).option("sep", sep).option("header", str(header).lower()).csv(path)


def recompress(spark: SparkSession, src: str, dst: str, codec: str = "gzip") -> None:
    """Copy text files, compressing with ``codec``; the input codec is detected from the extension."""
    spark.read.text(src).write.option("compression", codec).text(dst)


def codec_for(path: str) -> str | None:
    for ext, codec in CODEC_BY_EXTENSION.items():
        if path.endswith(ext):
            return codec
    return None


def text_to_parquet(spark: SparkSession, src: str, dst: str) -> None:
    """Lines to Parquet ``(offset, line)`` rows."""
    from tidepool.sources.files import read_lines
    read_lines(spark, src, offsets=True).withColumnRenamed("value", "line").write.parquet(dst)


def parquet_to_json_lines(spark: SparkSession, src: str, dst: str) -> None:
    """Each Parquet record as one JSON object per line."""
    spark.read.parquet(src).write.json(dst)


def write_sequence_file(df: DataFrame, key: str, value: str, path: str, codec: str | None = None) -> None:
    """Key/value container output (block-compressed when a codec class is given)."""
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path, compressionCodecClass=codec)


def pack_small_files(spark: SparkSession, src: str, dst: str) -> None:
    """Compact many small files into Parquet (path, bytes) records."""
    spark.read.format("binaryFile").load(src).select("path", "content").write.parquet(dst)


def key_ranges(table: DataFrame, key: str) -> DataFrame:
    """The lowest and highest ``key`` of each file (file, low, high) of a table read from files."""
    return table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))


def files_with_key(ranges: DataFrame, value) -> list[str]:
    """The files whose ``key_ranges`` include ``value``, in order: of sorted files the one that has it, or several if it is frequent."""
    return sorted(r["file"] for r in ranges.where(F.lit(value).between(F.col("low"), F.col("high"))).select("file").collect())


def write_sorted_lookup(df: DataFrame, key: str, path: str, files: int | None = None) -> None:
    """``files`` files (as many as suit the data if None) of ascending key ranges, sorted by ``key``, with the range of each file in ``_ranges``.

    Rows with equal keys may fill several files, so a frequent key doesn't land in one task.
    """
    order = [F.col(key), F.xxhash64(*df.columns)]
    ranged = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    ranged.sortWithinPartitions(key).write.parquet(path)
    key_ranges(df.sparkSession.read.parquet(path), key).coalesce(1).write.parquet(f"{path}/_ranges")


def lookup_by_key(spark: SparkSession, path: str, key: str, value, first: bool = False) -> DataFrame:
    """All records (or only the first in file order) with this ``key``; only the files whose range includes it are opened."""
    files = files_with_key(spark.read.parquet(f"{path}/_ranges"), value)
    hits = spark.read.parquet(*files).where(F.col(key) == F.lit(value)) if files else spark.read.parquet(path).where("false")
    if first:
        hits = hits.select("*", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_r")) \
            .orderBy("_f", "_r").limit(1).drop("_f", "_r")
    return hits


def write_bucketed(df: DataFrame, table: str, n: int, key: str, sort: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Hash-bucketed, sorted catalog table; joins on ``key`` between such tables need no shuffle."""
    w = df.write.bucketBy(n, key)
    if sort:
        w = w.sortBy(*sort)
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)
    return df.sparkSession.table(table)


def create_table_as(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Create (or replace) a catalog table stored as Parquet, ORC, JSON, Avro or CSV."""
    w = df.write.format(fmt)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_jdbc(df: DataFrame, url: str, table: str, types: dict[str, str] | None = None, mode: str = "append",
               properties: dict | None = None) -> None:
    """Database export; ``types`` overrides the created column types (e.g. {"name": "VARCHAR(64)"})."""
    w = df.write.mode(mode)
    if types:
        w = w.option("createTableColumnTypes", ", ".join(f"{k} {v}" for k, v in types.items()))
    w.jdbc(url, table, properties=properties or {})
