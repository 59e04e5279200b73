"""Stored steps of a job that are computed again only when their input has changed."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.sources.files import file_inventory


def input_fingerprint(spark: SparkSession, paths: list[str]) -> list[tuple]:
    """What changes when a file under ``paths`` is added, removed, renamed or written again; contents are not read."""
    found = []
    for path in paths:
        file = ("path", F.col("modificationTime").cast("double"), "length")
        marks = (F.bit_xor(F.xxhash64(F.lit(seed), *file)) for seed in (1, 2))
        found.append(tuple(file_inventory(spark, path).agg(F.count(F.lit(1)), F.sum("length"), *marks).first()))
    return found


class StepStore:
    """Keeps each step's result under ``root``/step/fingerprint/run.

    The fingerprint covers the files that the step reads and its parameters.  A run that failed half-way is
    ignored, as its folder has no success marker; two runs at a time write to different folders.  Nothing is ever deleted: older
    results serve again if the old input comes back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.computed: list[str] = []

    def step(self, name: str, inputs: list[str], build: Callable[[], DataFrame], **parameters) -> DataFrame:
        """The stored result of ``build()``, which is called only if there is none for the present input.

        Change a parameter, such as a version number, whenever the code behind ``build`` changes.  The names of
        computed steps are listed in ``computed``.
        """
        state = json.dumps([input_fingerprint(self.spark, inputs), parameters], sort_keys=True, default=str)
        folder = f"{self.root}/{name}/{hashlib.sha256(state.encode()).hexdigest()[:32]}"
        stored = self._complete_run(folder)
        if stored is None:
            stored = f"{folder}/{uuid.uuid4().hex}"
            build().write.parquet(stored)
            self.computed.append(name)
        return self.spark.read.parquet(stored)

    def _complete_run(self, folder: str) -> str | None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
        markers = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return markers[0].getPath().getParent().toString() if markers else None
