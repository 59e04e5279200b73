"""Token files: the ids of a corpus in document order, compressed, and readable in parallel.

The files are Parquet, so any store that Spark reaches can hold them and a failed task leaves no
partial output.  A row is a segment of a few million ids with the documents it holds, one
frequency table, and independently coded blocks (see ``ans``).  ``part`` and ``segment`` number the rows in
document order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.llm import ans
from tidepool.llm.bpe import encoder
from tidepool.llm.scan import text_slices
from tidepool.session import ship_library

SEGMENT_IDS = 1 << 22
SCHEMA = ("part int, segment int, doc_ids array<long>, lengths array<long>, n_ids long, symbols binary, frequencies binary, "
          "payload binary, starts array<long>, checksums array<long>")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of ``key``.

    A null text counts as empty: its ids are the end id alone.  Rows with equal keys stand next to
    each other, ordered by text; null keys come first.  An empty table gives files without segments.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        from pyspark import TaskContext
        part, segment = TaskContext.get().partitionId(), 0
        e = encoder(shared.value)
        keys, lengths, ids, held = [], [], [], 0

        def flush():
            flat = np.concatenate(ids)
            s = ans.encode(flat)
            row = [part, segment, keys, lengths, len(flat), s.symbols, s.frequencies, s.payload, s.starts, s.checksums]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            for first, values in text_slices(batch.column(1)):
                own, ends = e.encode(values)
                with_end = np.insert(own, ends, np.uint32(end_id))
                keys += batch.column(0).slice(first, len(values)).to_pylist()
                lengths += (np.diff(ends, prepend=0) + 1).tolist()
                ids.append(with_end.astype(np.uint32))
                held += len(with_end)
                if held >= SEGMENT_IDS:
                    yield flush()
                    segment += 1
                    keys, lengths, ids, held = [], [], [], 0
        if keys:
            yield flush()

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], SCHEMA).schema)
    names, types = arrow.names, [f.type for f in arrow]
    source = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    ordered = source.repartitionByRange("_key").sortWithinPartitions("_key", "_text")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start, n_tokens, ids (array<int>).

    ``start`` counts the ids of all documents before it.
    """
    return _read(spark, path, "ids array<int>", lambda ids, ends: pa.ListArray.from_arrays(
        np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32)))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with ids_crc32 in place of the ids: the checksum of a document's ids as
    little-endian unsigned 32-bit integers."""
    def digest(ids, ends):
        view = memoryview(ids.astype("<u4")).cast("B")
        starts = [0, *ends.tolist()]
        return pa.array([zlib.crc32(view[4 * a:4 * b]) for a, b in zip(starts, starts[1:])], pa.int64())
    return _read(spark, path, "ids_crc32 long", digest)


def _read(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    ship_library(spark)
    segments = spark.read.parquet(path)
    # One row per file part reaches the window without partitions; segments are counted within their part.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    earlier = parts.select("part", F.coalesce(F.sum("_ids").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    sizes = segments.select("part", "segment", "n_ids")
    before = sizes.select("part", "segment", F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_within"))
    offsets = before.join(earlier, "part").select("part", "segment", (F.col("_base") + F.col("_within")).alias("_start"))
    name = column.split()[0]

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                r = {n: batch.column(i)[row].as_py() for i, n in enumerate(batch.schema.names)}
                ids = ans.decode(ans.Segment(r["symbols"], r["frequencies"], r["payload"], r["starts"], r["checksums"], r["n_ids"]))
                lengths = np.array(r["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["part"]] * len(lengths), pa.int32()), pa.array([r["segment"]] * len(lengths), pa.int32()),
                     pa.array(r["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths), make(ids, ends)],
                    names=["part", "segment", "doc_id", "_offset", "n_tokens", name])

    docs = segments.mapInArrow(run, f"part int, segment int, doc_id long, _offset long, n_tokens long, {column}")
    return docs.join(offsets, ["part", "segment"]).select("doc_id", (F.col("_start") + F.col("_offset")).alias("start"), "n_tokens", name)
