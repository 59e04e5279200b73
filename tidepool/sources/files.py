"""File-level readers: lines with offsets, key/value lines, whole files, globs, dates and formats."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, offsets: bool = False) -> DataFrame:
    """One row per line (``value``); with ``offsets`` also the byte offset where each line starts.

    Offsets come from Hadoop's line reader, whose key is the byte position, so files split
    across tasks as usual.
    """
    if not offsets:
        return spark.read.text(path)
    rdd = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return rdd.toDF(["offset", "value"])


def read_key_value(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Split each line at the first separator into key and value (no separator: empty value)."""
    parts = F.split(F.col("value"), re.escape(sep), 2)
    return spark.read.text(path).select(parts[0].alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def read_line_batches(spark: SparkSession, path: str, n: int) -> DataFrame:
    """Deal a manifest out ``n`` lines per task: each line gets a batch number, batches become partitions."""
    lines = read_lines(spark, path, offsets=True).withColumn("file", F.input_file_name())
    w = Window.partitionBy("file").orderBy("offset")
    numbered = lines.withColumn("line_no", F.row_number().over(w) - 1)
    batched = numbered.withColumn("batch", F.concat_ws(":", "file", F.floor(F.col("line_no") / n).cast("string")))
    return batched.repartition("batch").select("batch", "line_no", "value")


def read_whole_files(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """One (path, content) row per file; files are never split."""
    if as_text:
        return spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), F.col("value").alias("content"))
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_small_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of many small files, packed several files per task, each row keeping its file name."""
    return spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_glob(spark: SparkSession, pattern: str, include: str | None = None, exclude: str | None = None,
              fmt: str = "text") -> DataFrame:
    """Files matching a glob, kept or dropped by an anchored regular expression on the whole path."""
    df = spark.read.format(fmt).load(pattern).select("*", F.col("_metadata.file_path").alias("_path"))
    if include:
        df = df.where(F.col("_path").rlike(f"^(?:{include})$"))
    if exclude:
        df = df.where(~F.col("_path").rlike(f"^(?:{exclude})$"))
    return df.drop("_path")


def date_folders(root: str, start: date, end: date) -> list[str]:
    """``root/yyyy/MM/dd`` folders for every day from ``start`` to ``end``, both inclusive."""
    days = (end - start).days
    return [f"{root.rstrip('/')}/{(start + timedelta(d)).strftime('%Y/%m/%d')}" for d in range(days + 1)]


def read_date_range(spark: SparkSession, root: str, start: date, end: date, fmt: str = "text") -> DataFrame:
    """Only the day folders in [start, end] are listed and read (plain date paths, pruned up front)."""
    folders = date_folders(root, start, end)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    existing = [f for f in folders if jvm.org.apache.hadoop.fs.Path(f).getFileSystem(conf).exists(jvm.org.apache.hadoop.fs.Path(f))]
    if not existing:
        return spark.createDataFrame([], "value string")
    return spark.read.format(fmt).load(existing)


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """A queryable listing of files under ``path``: path, size and modification time (contents not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Delimited text under a full, partial or absent schema; a field that does not parse becomes null.

    Without a schema every field is a string (``_c0, _c1, ...``).  A partial schema names the
    first columns; extra fields are dropped and missing fields are null.
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.csv(path)
    return reader.schema(schema).csv(path)


# Hive's default nesting separators: fields, collection items, map keys.
FIELD_SEP, ITEM_SEP, KEY_SEP = "\u0001", "\u0002", "\u0003"


def read_nested_delimited(spark: SparkSession, path: str, kinds: list[tuple[str, str]]) -> DataFrame:
    """Text with arrays, maps and structs nested by the \\x01, \\x02, \\x03 separators.

    ``kinds`` lists (name, kind) with kind ``string``, ``int``, ``array``, ``map`` or ``struct``.
    """
    fields = F.split(F.col("value"), FIELD_SEP, -1)
    cols = []
    for i, (name, kind) in enumerate(kinds):
        f = F.get(fields, i)
        if kind == "array":
            cols.append(F.split(f, ITEM_SEP, -1).alias(name))
        elif kind == "map":
            cols.append(F.str_to_map(f, ITEM_SEP, KEY_SEP).alias(name))
        elif kind == "struct":
            cols.append(F.split(f, ITEM_SEP, -1).alias(name))
        elif kind == "int":
            cols.append(f.try_cast("int").alias(name))
        else:
            cols.append(f.alias(name))
    return spark.read.text(path).select(*cols)


def parse_fixed_width(df: DataFrame, ranges: dict[str, str], col: str = "value") -> DataFrame:
    """Columns cut at 1-based inclusive ranges such as ``{"year": "16-19"}``; a range past the end is null."""
    from tidepool.functions.fixed_width import cut, parse_ranges
    out = []
    for name, spec in ranges.items():
        (a, b), = parse_ranges(spec)
        out.append(cut(F.col(col), a, b).alias(name))
    return df.select("*", *out)


def parse_regex(df: DataFrame, pattern: str, names: list[str], col: str = "value") -> DataFrame:
    """One column per capture group; rows that do not match get nulls."""
    ok = F.col(col).rlike(pattern)
    return df.select("*", *[F.when(ok, F.regexp_extract(col, pattern, i + 1)).alias(n) for i, n in enumerate(names)])


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the nested schema is inferred unless given."""
    r = spark.read
    return (r.schema(schema) if schema else r).json(path)


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_merged_schema(spark: SparkSession, root: str) -> DataFrame:
    """All Parquet files under ``root`` as one table with every column that some file or folder name has.

    A column that a row's file lacks is null; files without rows still contribute their columns.  Spark reads the files'
    schemas in parallel.  Columns stand in alphabetical order, so they don't depend on the file that comes first.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(root)
    return merged.select(*(F.col(f"`{name}`") for name in sorted(merged.columns)))


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Binary key/value container files as (key, value) rows."""
    return spark.sparkContext.sequenceFile(path).toDF(["key", "value"])


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1, properties: dict | None = None) -> DataFrame:
    """Parallel database import: ``partitions`` range queries over a numeric column."""
    if column:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def read_libsvm(spark: SparkSession, path: str, features: int | None = None) -> DataFrame:
    """Sparse labelled vectors in LIBSVM text format."""
    r = spark.read.format("libsvm")
    if features:
        r = r.option("numFeatures", str(features))
    return r.load(path)
