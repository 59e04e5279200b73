"""Self-describing record containers (Avro) with writer/reader schema resolution."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# The short name needs the Avro module registered; the class name works whenever the
# Avro data source is on the classpath.
AVRO_FORMATS = ["avro", "org.apache.spark.sql.avro.AvroFileFormat"]


def _avro_format(spark: SparkSession) -> str:
    for fmt in AVRO_FORMATS:
        try:
            spark.read.format(fmt).schema("x int").load("/nonexistent-probe-path-for-avro")
        except Exception as exc:  # a missing path means the format itself resolved
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return fmt
            continue
    raise RuntimeError("no Avro data source available")


def write_avro(df: DataFrame, path: str, writer_schema: dict | None = None, mode: str = "errorifexists") -> None:
    """Write Avro container files; the schema travels inside every file."""
    w = df.write.mode(mode).format(_avro_format(df.sparkSession))
    if writer_schema:
        w = w.option("avroSchema", json.dumps(writer_schema))
    w.save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: dict | None = None) -> DataFrame:
    """Read Avro files, resolving each writer schema against ``reader_schema`` when given.

    Resolution follows Avro rules: fields are matched by name or alias, reader-only fields take
    their defaults, writer-only fields are skipped, and incompatible types fail the read.
    """
    r = spark.read.format(_avro_format(spark))
    if reader_schema:
        r = r.option("avroSchema", json.dumps(reader_schema))
    return r.load(path)
