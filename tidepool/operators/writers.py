"""Partitioned writes that stay balanced when one folder would hold a large share of rows."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.operators.joins import join_bounded
from tidepool.session import ship_library

# Rows per output file slice inside one partition folder.
ROWS_PER_SLICE = 2_000_000


def write_partitioned(df: DataFrame, cols: list[str], path: str, fmt: str = "parquet", mode: str = "errorifexists",
                      rows_per_slice: int = ROWS_PER_SLICE, tasks: int | None = None) -> None:
    """Write ``df`` into one folder per distinct value of ``cols``.

    A first aggregate counts rows per folder (one row per folder).  A folder with more than
    ``rows_per_slice`` rows is cut into that many hash slices, each written by its own task,
    so a hot folder never lands in one task; small folders stay one file.  The shuffle uses a
    fixed number of tasks sized by the cluster's parallelism, because writing many small
    folders costs per file, not per byte, and must not be coalesced into a single task.  A new
    Parquet folder on a mounted disk is written by ``write_local_folders``.
    """
    spark = df.sparkSession
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    plan = counts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
                         F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_slice))).cast("int").alias("_slices"))
    # Null partition values must still meet their count row.
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(cols)]
    keyed = join_bounded(df, plan, cond, how="inner").drop(*[f"_k{i}" for i in range(len(cols))])
    salted = keyed.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_slices")))
    n = tasks or max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    out = salted.repartition(n, *cols, "_slice").drop("_slices", "_slice")
    folder = mounted_path(spark, path)
    if folder and fmt == "parquet" and mode == "errorifexists" and not os.path.exists(folder):
        write_local_folders(out, cols, folder)
    else:
        out.write.mode(mode).partitionBy(*cols).format(fmt).save(path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it; None if it is in a store that only Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_local_folders(df: DataFrame, cols: list[str], path: str) -> None:
    """Write ``df``, whose tasks hold whole folders or slices of them, as ``path``/column=value/.../part.parquet.

    Hadoop starts several processes for each file and folder that it makes on a local disk, which takes far longer than
    writing a few rows.  Here each task writes its files itself.  The new folder gets its name when all tasks have
    ended, so nobody sees a part of it; a task that runs again replaces its own files.
    """
    ship_library(df.sparkSession)
    values = [f"_value{i}" for i in range(len(cols))]
    named = df.select(*[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("__HIVE_DEFAULT_PARTITION__")).alias(v)
                        for c, v in zip(cols, values)], *[c for c in df.columns if c not in cols])
    unfinished = os.path.join(os.path.dirname(path), f"_{os.path.basename(path)}-{uuid.uuid4().hex}")
    os.makedirs(unfinished)
    named.sortWithinPartitions(*values).mapInArrow(folder_files(unfinished, cols), "files long").agg(F.sum("files")).collect()
    open(os.path.join(unfinished, "_SUCCESS"), "w").close()
    os.rename(unfinished, path)


def folder_name(column: str, value: str) -> str:
    """``column=value`` with the characters escaped that Spark escapes in folder names."""
    return "=".join(re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", part) for part in (column, value))


def folder_files(path: str, cols: list[str]):
    """Write the rows of a task, sorted by their first columns (the values of ``cols``), to one file per folder."""
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext
        task = TaskContext.get()
        name, unfinished = f"part-{task.partitionId():05d}.parquet", f"_{task.taskAttemptId()}"
        files, now, folder, writer = 0, None, None, None

        def close():
            if writer:
                writer.close()
                os.replace(os.path.join(folder, unfinished), os.path.join(folder, name))

        for batch in batches:
            keys, rows = batch.columns[:len(cols)], batch.select(batch.schema.names[len(cols):])
            change = [i + 1 for key in keys for i in pc.indices_nonzero(pc.not_equal(key[1:], key[:-1])).to_pylist()]
            starts = sorted({0, *change}) if batch.num_rows else []
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                values = [key[start].as_py() for key in keys]
                if values != now:
                    close()
                    now, folder = values, os.path.join(path, *map(folder_name, cols, values))
                    os.makedirs(folder, exist_ok=True)
                    writer, files = pq.ParquetWriter(os.path.join(folder, unfinished), rows.schema), files + 1
                writer.write_batch(rows.slice(start, end - start))
        close()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})
    return run
