"""Best-fit packing of token sequences in levels.

Each partition packs its own pieces by best fit, longest first.  A group then has at most one
sequence that is half full or less.  Its emptiest sequences go on as items to the next level, where
the leftovers of several groups are packed again, until one group remains; the others are final.
Every level hands on a fixed number of sequences per group, so no task grows with the corpus.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.bpe import encoder
from tidepool.llm.corpus import settle
from tidepool.llm.scan import text_slices
from tidepool.session import ship_library

PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>"
#: Sequences that a group hands on, groups that meet in the next level, and pieces that a task packs at once.
HANDED_ON, FAN_IN, HELD = 64, 16, 200_000


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each item, and the tokens each sequence holds.

    Items are placed from the longest; each goes where the least room stays.  ``rooms`` has a bit
    for every amount of free room that some sequence has.
    """
    place = np.empty(len(lengths), np.int64)
    open_, rooms, free = [[] for _ in range(size + 1)], 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(free)
            free.append(size)
        free[b] = room = room - n
        if room:
            open_[room].append(b)
            rooms |= 1 << room
        place[i] = b
    return place, size - np.array(free, np.int64)


def _gather(pieces: pa.StructArray, owner: np.ndarray, n: int) -> pa.ListArray:
    """Lists of pieces by ``owner``, with each piece's place in its list's sequence."""
    by = np.argsort(owner, kind="stable")
    columns = {f.name: pieces.field(i).to_numpy(zero_copy_only=False)[by] if f.name != "doc_id" else pieces.field(i).take(pa.array(by))
               for i, f in enumerate(pieces.type)}
    ends = np.cumsum(columns["length"])
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    columns["offset"] = ends - columns["length"] - np.repeat(np.concatenate([[0], ends])[first[:-1]], np.diff(first))
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, pieces.type[i].type) for i, c in enumerate(columns.values())]
    return pa.ListArray.from_arrays(first.astype(np.int32), pa.StructArray.from_arrays(arrays, fields=list(pieces.type)))


def _pack(pieces: pa.StructArray, item_of: np.ndarray, lengths: np.ndarray, size: int, last: bool) -> pa.RecordBatch:
    """Pack items, each one or more pieces; mark the sequences that go on to the next level."""
    place, used = best_fit(lengths, size)
    contents = _gather(pieces, place[item_of], len(used))
    go_on = np.zeros(len(used), bool)
    if not last:
        emptiest = np.argsort(used, kind="stable")[:HANDED_ON]
        go_on[emptiest[used[emptiest] < size]] = True
    return pa.RecordBatch.from_arrays([contents, pa.array(used), pa.array(go_on)], names=["pieces", "used", "go_on"])


def cut(ids: np.ndarray, ends: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Pieces of at most ``size`` ids of each text; only a longer text is cut, and its first piece may be shorter."""
    lengths = np.diff(ends, prepend=0)
    parts = -(-lengths // size)
    text = np.repeat(np.arange(len(ends)), parts)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    head = (lengths - (parts - 1) * size)[text]
    start = np.where(piece > 0, head + (piece - 1) * size, 0)
    length = np.where(piece > 0, size, head)
    view = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    begin = ((ends - lengths)[text] + start) * 4
    crc = np.array([zlib.crc32(view[a:a + n]) for a, n in zip(begin.tolist(), (4 * length).tolist())], np.int64)
    return {"text": text, "piece": piece, "start": start, "length": length, "crc": crc}


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the ids of all texts, each followed by ``end_id``, into few sequences of at most ``size``.

    Returns a row per piece: doc_id, piece (from 0), start (ids of its text before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), sequence_id, and offset, its place in
    that sequence.  A null text counts as empty and holds its end id alone.  Null and repeated keys
    are packed like others; an empty table gives no rows.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    from pyspark.sql.pandas.types import to_arrow_type
    schema = f"pieces array<{PIECE}>, used long, go_on boolean"
    spark = docs.sparkSession
    struct = to_arrow_type(spark.createDataFrame([], f"p {PIECE}").schema["p"].dataType)

    def first_level(batches):
        e, held, count = encoder(shared.value), [], 0
        for batch in batches:
            for first, values in text_slices(batch.column(1)):
                ids, ends = e.encode(values)
                ids = np.insert(ids, ends, np.uint32(end_id)).astype(np.uint32)
                p = cut(ids, ends + np.arange(1, len(ends) + 1), size)
                keys = batch.column(0).slice(first, len(values)).take(pa.array(p["text"]))
                columns = [keys, *(pa.array(p[n], struct[i].type) for i, n in enumerate(("piece", "start", "length", "crc", "start"), 1))]
                held.append(pa.StructArray.from_arrays(columns, fields=list(struct)))
                count += len(keys)
                if count >= HELD:
                    yield from packed(held, last=False)
                    held, count = [], 0
        if count:
            yield from packed(held, last=False)

    def packed(held, last):
        pieces = pa.concat_arrays(held)
        yield _pack(pieces, np.arange(len(pieces)), pieces.field(3).to_numpy(), size, last)

    def next_level(last):
        def run(batches):
            for table in [pa.Table.from_batches(b)] if (b := [x for x in batches if x.num_rows]) else []:
                lists = table.column(0).combine_chunks()
                lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
                items = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                yield _pack(lists.flatten(), items, table.column(1).to_numpy(), size, last)
        return run

    source = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    level = settle(source.mapInArrow(first_level, schema))
    final, groups = [level.where(~F.col("go_on"))], level.rdd.getNumPartitions()
    while groups > 1:
        groups = -(-groups // FAN_IN)
        left = level.where("go_on").select("pieces", "used", "go_on").repartition(groups)
        level = settle(left.mapInArrow(next_level(groups == 1), schema))
        final.append(level.where(~F.col("go_on")))
    final.append(level.where("go_on"))
    sequences = reduce(DataFrame.union, final).select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return sequences.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
