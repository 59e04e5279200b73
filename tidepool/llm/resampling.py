"""Draw the documents that look most like a target set, by importance weights on hashed word runs.

Arrow kernels split the texts and number the words of a run of rows.  Neighbouring numbers, combined and
numbered again, stand for runs of two and three words, so each different run is hashed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.corpus import map_texts, settle
from tidepool.llm.scan import text_slices
from tidepool.operators.ranking import with_global_position
from tidepool.session import ship_library

#: Between words stands everything in ASCII but digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST = 3


def word_runs(values: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to LONGEST: the text that holds each run of so many words, and the run's bucket.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pa.array(values, pa.binary()).cast(pa.string())), BREAKS)
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    encoded = pc.dictionary_encode(flat.filter(full))
    owner = np.concatenate([owner.filter(full).to_numpy().astype(np.int64), np.full(LONGEST, -1)])
    word = encoded.indices.to_numpy().astype(np.int64)
    distinct = encoded.dictionary.cast(pa.binary()).to_pylist()
    continued = [b" " + w for w in distinct]
    at, run, crc = np.arange(len(word)), word, np.fromiter(map(crc32, distinct), np.int64, len(distinct))
    yield owner[at], (crc % buckets)[run]
    for more in range(1, LONGEST):
        inside = owner[at] == owner[at + more]
        at = at[inside]
        pairs = pc.dictionary_encode(pa.array(run[inside] * len(distinct) + word[at + more]))
        first, last = np.divmod(pairs.dictionary.to_numpy(), max(1, len(distinct)))
        crc = np.fromiter(map(crc32, map(continued.__getitem__, last.tolist()), crc[first].tolist()), np.int64, len(first))
        run = pairs.indices.to_numpy().astype(np.int64)
        yield owner[at], (crc % buckets)[run]


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; each task sends one row for a bucket."""
    ship_library(texts.sparkSession)

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, values in text_slices(batch.column(0)):
                for _, bucket in word_runs(values, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down."""
    n_source, n_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * n_source / ((s + 1.0) * n_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the key and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = 10_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_features, weight, score and rank of every document; rank is null unless the document is drawn.

    Of the documents with ``least_words`` words or more, ``percent`` are drawn without replacement, in proportion to
    the likelihood ratio of ``target`` to ``docs``: those with the highest sum of weight and noise, ties to smaller
    keys.  Null and empty texts have no features and weight 0.  Rows with equal keys get equal noise and are
    drawn each on its own.  An empty target is a flat one.  Other columns are not read.
    """
    gain = gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))

    def make():
        def work(values: list[bytes]):
            words = features = weight = None
            for owner, bucket in word_runs(values, buckets):
                n = np.bincount(owner, minlength=len(values))
                sums = np.bincount(owner, gain[bucket], len(values)).astype(np.int64)
                words, features, weight = (n, n, sums) if words is None else (words, features + n, weight + sums)
            return [words, features, weight]
        return work

    weighed = map_texts(docs.select(F.col(key), F.col(text)), [key], text, "_words long, n_features long, weight long", make)
    scored = settle(weighed.withColumn("score", F.col("weight") + _noise(key, seed)))
    eligible = scored.where(F.col("_words") >= least_words)
    drawn = percent * eligible.count() // 100
    order = [F.col("score").desc(), F.col(key), F.col("n_features"), F.col("weight")]
    placed = with_global_position(eligible, order, "_place").withColumn("rank", F.when(F.col("_place") <= drawn, F.col("_place")).cast("long"))
    rest = scored.where(F.col("_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [key, "n_features", "weight", "score", "rank"]
    return placed.select(columns).union(rest.select(columns))
