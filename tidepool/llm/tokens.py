"""Token ids of whole texts, and the texts that the ids stand for."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.bpe import encoder
from tidepool.llm.corpus import map_texts


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the token ids (``ids``) of every whole text.

    ``tokenizer`` is the content of a tokenizer file.  A null text counts as empty and has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        e = encoder(shared.value)

        def work(values: list[bytes]):
            ids, ends = e.encode(values)
            return [pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32))]
        return work

    return map_texts(docs, [key], text, "ids array<int>", make)


def decode_ids(rows: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and the text of each array of ids; null ids give the empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        for batch in batches:
            e = encoder(shared.value)
            texts = [e.decode(np.array(x.as_py() or [], np.int64)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    source = rows.select(key, ids)
    schema = type(source.schema)([source.schema[key]]).add("text", "string")
    return source.mapInArrow(run, schema)


def round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests of every text's ids and of what they decode to.

    Returns ``key``, n_tokens, ids_sha256 (of the decimal ids, joined by commas) and decoded_sha256 (of the
    decoded text).  Null, empty and repeated texts are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        e = encoder(shared.value)
        decimal = [str(i) for i in range(e.size)]

        def work(values: list[bytes]):
            ids, ends = e.encode(values)
            first, counts, of_ids, of_text = 0, [], [], []
            for end in ends.tolist():
                own = ids[first:end].tolist()
                first = end
                counts.append(len(own))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, own)).encode()).hexdigest())
                raw = b"".join(map(e.bytes_of.__getitem__, own))
                of_text.append(hashlib.sha256(raw.decode("utf-8", "replace").encode()).hexdigest())
            return [counts, of_ids, of_text]
        return work

    return map_texts(docs.select(F.col(key), F.col(text)), [key], text,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
