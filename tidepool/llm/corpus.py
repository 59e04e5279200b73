"""How the operators of this package read tables and run vectorised code over a text column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.scan import text_slices
from tidepool.session import checkpoint_root, ensure_utc, ship_library
from tidepool.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table, in the partitions in which Spark scans it."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def map_texts(df: DataFrame, keep: list[str], text: str, schema: str,
              make: Callable[[], Callable[[list[bytes]], list[Iterable]]]) -> DataFrame:
    """New columns computed from a text column, a bounded run of rows at a time.

    ``make()`` is called once in each task and gives a function from UTF-8 values (null as the
    empty text) to one sequence per new column.  ``schema`` describes the new columns; the
    columns in ``keep`` stand before them.  Other columns of ``df`` are not read.
    """
    ship_library(df.sparkSession)
    source = df.select(*keep) if text in keep else df.select(*keep, text)
    at = source.columns.index(text)
    new = df.sparkSession.createDataFrame([], schema).schema
    full = type(new)([source.schema[c] for c in keep] + list(new))
    from pyspark.sql.pandas.types import to_arrow_schema
    types = [f.type for f in to_arrow_schema(new)]
    names = full.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            for first, values in text_slices(batch.column(at)):
                work = work or make()
                columns = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(work(values), types)]
                kept = [batch.column(i).slice(first, len(values)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *columns], names=names)

    return source.mapInArrow(run, full)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
