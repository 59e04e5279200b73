"""One folder per value: names and rows as Spark's own writer gives, in few files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidepool.operators.writers import write_partitioned


def _files(path: str) -> dict[str, int]:
    """Files of each folder with rows, checksum files included."""
    return {os.path.relpath(folder, path): len(files) for folder, _, files in os.walk(path) if folder != str(path) and files}


def test_folders_match_those_of_the_plain_writer(spark, tmp_path):
    names = ["plain", "a/b:c=d", "50% [x] {y}^", "tab\t'quote' \"q\" ?*#\\", "ås", "", None]
    df = spark.createDataFrame([(n, i % 3, f"{n}-{i}", i) for i, n in enumerate(names * 6)], "name string, n int, text string, at long").select(
        "name", F.date_add(F.lit("2024-02-28").cast("date"), F.col("n")).alias("day"), "text", F.timestamp_seconds("at").alias("at"))
    plain, path = str(tmp_path / "plain"), str(tmp_path / "out")
    df.write.partitionBy("name", "day").parquet(plain)
    write_partitioned(df, ["name", "day"], path)
    assert set(_files(path)) == set(_files(plain))
    # Empty and missing names share a folder, but not a task.
    assert {n for folder, n in _files(path).items() if "__HIVE_DEFAULT_PARTITION__" not in folder} == {1}
    got, want = spark.read.parquet(path), spark.read.parquet(plain)
    assert got.dtypes == want.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and got.count() == 42
    assert os.listdir(tmp_path).count("out") == 1 and len(os.listdir(tmp_path)) == 2


def test_a_full_folder_is_cut_into_slices(spark, tmp_path):
    path = str(tmp_path / "out")
    write_partitioned(spark.range(5000).select(F.lit("x").alias("name"), "id"), ["name"], path, rows_per_slice=1000)
    assert 1 < _files(path)["name=x"] <= 5
    assert spark.read.parquet(path).agg(F.count("id"), F.countDistinct("id")).first() == (5000, 5000)
