"""Fixed-length binary records (10-byte key + 90-byte value) without delimiters."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.session import ship_library
from tidepool.sources.files import file_inventory

KEY_LENGTH = 10
VALUE_LENGTH = 90
RECORD_LENGTH = KEY_LENGTH + VALUE_LENGTH
READ_BYTES = 40_000 * RECORD_LENGTH


def _locate(path: str):
    """The local or remote file system that holds ``path``, and the path in it."""
    from pyarrow import fs
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    return filesystem, inner


def write_partition_files(df: DataFrame, folder: str, key: str = "rec_key", value: str = "rec_value") -> DataFrame:
    """Write each partition of ``df`` as ``part-NNNNNNNNNN`` holding its records back to back.

    Runs in the executors (``mapInPandas``); a task writes a temporary file and renames it
    when complete, so a retried or speculative task leaves exactly one whole file.  Returns a
    small frame with one row per partition: file name and record count.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        name = f"part-{pid:010d}"
        filesystem, root = _locate(folder)
        filesystem.create_dir(root, recursive=True)
        tmp = f"{root}/.{name}.{TaskContext.get().taskAttemptId()}.tmp"
        count = 0
        with filesystem.open_output_stream(tmp) as out:
            for pdf in batches:
                keys, values = pdf[key].map(bytes), pdf[value].map(bytes)
                bad = (keys.map(len) != KEY_LENGTH) | (values.map(len) != VALUE_LENGTH)
                if bad.any():
                    raise ValueError(f"records must be {KEY_LENGTH}+{VALUE_LENGTH} bytes")
                out.write(b"".join(k + v for k, v in zip(keys, values)))
                count += len(pdf)
        filesystem.move(tmp, f"{root}/{name}")
        yield pd.DataFrame({"file": [name], "records": [count]})

    return df.select(key, value).mapInPandas(write, "file string, records long")


def read_fixed_records(spark: SparkSession, folder: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Records of every ``part-`` file in ``folder``: file, idx (from 0), rec_key and rec_value.

    Files of any size are read in ranges of whole records, about ``split_bytes`` each, by as many tasks; a task holds a few
    megabytes at a time.  A file that doesn't end with a whole record is an error before anything is read.
    """
    ship_library(spark)
    name = F.element_at(F.split("path", "/"), -1)
    files = file_inventory(spark, folder).select("path", name.alias("file"), "length").where(F.col("file").startswith("part-") & (F.col("length") > 0))
    partial = files.where(F.col("length") % RECORD_LENGTH != 0).first()
    if partial:
        raise ValueError(f"{partial['path']} has {partial['length']} bytes, which are not whole records of {RECORD_LENGTH}")
    step = max(1, split_bytes // RECORD_LENGTH) * RECORD_LENGTH
    ranges = files.select("path", "file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("start"),
                          "length").withColumn("end", F.least(F.col("start") + step, "length")).drop("length")
    # An explicit number, as adaptive execution would put these few small rows, and so all files, into one task.
    tasks = max(1, files.agg(F.sum(F.ceil(F.col("length") / step))).first()[0] or 1)
    return ranges.repartition(tasks).mapInArrow(_read_ranges, "file string, idx long, rec_key binary, rec_value binary")


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = _locate(row["path"])
            with filesystem.open_input_file(path) as source:
                for at in range(row["start"], row["end"], READ_BYTES):
                    data = source.read_at(min(READ_BYTES, row["end"] - at), at)
                    records = np.frombuffer(data, np.uint8).reshape(-1, RECORD_LENGTH)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["file"]] * len(records)), pa.array(at // RECORD_LENGTH + np.arange(len(records))),
                         _binary(records[:, :KEY_LENGTH]), _binary(records[:, KEY_LENGTH:])], names=["file", "idx", "rec_key", "rec_value"])


def _binary(cells: np.ndarray) -> pa.Array:
    """Each row of a byte matrix as one value."""
    ends = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(cells), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(cells))])
