"""Exact top-k search by BM25 over an inverted index in shards.

A shard indexes a run of documents where they are read: for every word, its documents in order, cut
into blocks of neighbouring documents.  The largest contribution of a word in a block bounds what a document there
can score, so a query skips the blocks, and the shards, whose bounds stay below its k-th best score.  Scores
use the statistics of the whole corpus, so the shards' results merge exactly.  Queries visit a shard in batches, which
share the work on its most common words.  The index never moves: queries
visit it in groups of bounded size, and a task carries their best scores from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.corpus import settle
from tidepool.llm.scan import Words, text_slices
from tidepool.session import ship_library

#: Documents of a block; a shard closes at so many documents or postings.
BLOCK, SHARD_DOCS, SHARD_POSTINGS = 8, 16384, 3_000_000
#: Words of all queries that visit the index together (at most 20 bytes each in every task).
GROUP_WORDS = 2_000_000
#: Words of a shard whose parts are also kept as a table (about 50 MB), and queries that visit a shard together.
COMMON_WORDS, TOGETHER = 512, 64
#: From so many documents on, rough sums come first; single precision keeps them within this part of the right ones.
MANY, ROUGH = 128, 1e-4
#: Runs of at least so many postings are copied one by one, shorter ones all at once.
LONG_RUN = 64
NONE = np.zeros(0)
K1, B = 1.2, 0.75
#: Scores are rounded to nine digits; a bound must lie this far below a score to rule a block out.
MARGIN = 1e-6

INDEX = "n long, words long, keys binary, lengths binary, terms array<long>, found array<int>, docs binary, counts binary"
FOUND = pa.schema([("query_id", pa.int64()), ("doc", pa.int64()), ("score", pa.float64())])


def word_counts(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash, count) of the distinct words of each text, without regard to the case of A-Z, and the texts' lengths."""
    w = Words(values, lower=True)
    text, term = w.text_of(), w.hashes().view(np.int64)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])[:len(text)])
    return text[first], term[first], np.diff(first, append=len(text)), np.diff(w.per_text)


def narrow(values: np.ndarray) -> bytes:
    """Unsigned integers in the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def widen(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` (``size[i]`` numbers) for every i."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the documents (key, text) of a task, one row each."""
    held, keys, n, postings = [], [], 0, 0

    def shard():
        doc, term, count, length = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((doc, term))
        terms, found = np.unique(term[order], return_counts=True)
        row = {"n": n, "words": int(length.sum()), "keys": np.concatenate(keys).tobytes(), "lengths": narrow(length), "terms": terms, "found": found.astype(np.int32),
               "docs": narrow(doc[order]), "counts": narrow(count[order])}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("n", pa.int64()), ("words", pa.int64()), ("keys", pa.binary()), ("lengths", pa.binary()), ("terms", pa.list_(pa.int64())),
            ("found", pa.list_(pa.int32())), ("docs", pa.binary()), ("counts", pa.binary())]))

    for batch in batches:
        for first, values in text_slices(batch.column(1)):
            doc, term, count, length = word_counts(values)
            held.append((doc + n, term, count, length))
            keys.append(batch.column(0).slice(first, len(values)).to_numpy(zero_copy_only=False).astype(np.int64))
            n, postings = n + len(values), postings + len(term)
            if n >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                yield shard()
                held, keys, n, postings = [], [], 0, 0
    if n:
        yield shard()


class Shard:
    """A shard's postings, each with what it adds to a score; ``mean`` is the corpus's mean length.

    ``vocabulary`` holds all words of the queries, ascending, with their ``weights``; other words don't matter here.  What
    the most common words add is kept as a table of documents and words, with the most that each adds in a block.
    """

    def __init__(self, row: dict, mean: float, vocabulary: np.ndarray, weights: np.ndarray):
        self.n, self.keys, terms, found = row["n"], np.frombuffer(row["keys"], np.int64), row["terms"], row["found"]
        at = np.minimum(np.searchsorted(terms, vocabulary), max(len(terms) - 1, 0))
        known = terms[at] == vocabulary if len(terms) else np.zeros(len(vocabulary), bool)
        self.place = np.where(known, at, -1)
        weight = np.zeros(len(terms))
        weight[at[known]] = weights[known]
        first = np.concatenate([[0], np.cumsum(found, dtype=np.int64)])
        doc, tf, lengths = widen(row["docs"], int(first[-1])), widen(row["counts"], int(first[-1])), widen(row["lengths"], self.n)
        self.norm = K1 * (1 - B + B * lengths / max(mean, 1e-9))
        part = np.repeat(weight, found) * tf * (K1 + 1) / (tf + self.norm[doc])
        self.most_of_word = np.maximum.reduceat(part, first[:-1]) if len(part) else part
        common = np.argsort(np.where(weight > 0, -found, 0), kind="stable")[:COMMON_WORDS]
        self.column, self.weight = np.full(len(terms), -1), weight[common]
        self.column[common] = np.arange(len(common))
        self.counts = np.zeros((self.n, len(common)), np.min_scalar_type(int(tf.max(initial=0))))
        self.rough = np.zeros((self.n, len(common)), np.float32)
        for i, word in enumerate(common.tolist()):
            own = slice(first[word], first[word + 1])
            self.counts[doc[own], i], self.rough[doc[own], i] = tf[own], part[own]
        self.most_in_block = np.maximum.reduceat(self.rough, np.arange(0, self.n, BLOCK))
        rare = (weight > 0) & (self.column < 0)
        self.first = np.concatenate([[0], np.cumsum(np.where(rare, found, 0), dtype=np.int64)])
        rare = np.repeat(rare, found)
        self.doc, self.part = doc[rare], part[rare]

    def rare_parts(self, at: np.ndarray) -> np.ndarray:
        """What the words at these places add to each document's score."""
        start, end = self.first[at], self.first[at + 1]
        long = end - start >= LONG_RUN
        some = runs(start[~long], (end - start)[~long])
        spans = [slice(a, b) for a, b in zip(start[long].tolist(), end[long].tolist())]
        return np.bincount(np.concatenate([self.doc[some], *(self.doc[s] for s in spans)]),
                           np.concatenate([self.part[some], *(self.part[s] for s in spans)]), self.n).astype(float, copy=False)

    def common_parts(self, docs: np.ndarray, column: np.ndarray) -> np.ndarray:
        """What the common words of these columns add to the documents' scores."""
        tf = self.counts[docs[:, None], column].astype(float)
        return (self.weight[column] * tf * (K1 + 1) / (tf + self.norm[docs, None])).sum(1)

    def top(self, queries: list[int], words: list[np.ndarray], best: list[np.ndarray], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, keys and scores of the documents that can be among its k best, given its ``best`` scores so far.

        ``words`` are places in the vocabulary.  Only the postings of the rarer words are read.  A document gets what the
        common words add only if the bound of its block can lift it to the k-th best score.  Queries with many such
        documents first get rough sums for all of them, in one matrix product.
        """
        places = [self.place[own] for own in words]
        places = [at[at >= 0] for at in places]
        columns = [self.column[at] for at in places]
        asked = np.zeros((len(queries), self.rough.shape[1]), np.float32)
        for row, column in zip(asked, columns):
            row[column[column >= 0]] = 1
        bounds = asked @ self.most_in_block.T * (1 + ROUGH)
        left, many = [], []
        for i, (query, at, column, scores) in enumerate(zip(queries, places, columns, best)):
            least = scores.min() if len(scores) >= k else 0.0
            docs = total = np.zeros(0, np.int64)
            if len(at) and self.most_of_word[at].sum() >= least - MARGIN:
                total = self.rare_parts(at[column < 0])
                total[self.keys == query] = -np.inf
                docs = np.flatnonzero(total + np.repeat(bounds[i], BLOCK)[:self.n] >= least - MARGIN)
                if len(docs) > MANY:
                    many.append(i)
            left.append((docs, total, least))
        rough = dict(zip(many, asked[many] @ self.rough.T))
        for i, (docs, total, least) in enumerate(left):
            if i in rough:
                sums = total + rough[i]
                if self.n > k:
                    least = max(least, np.partition(sums, -k)[-k] * (1 - ROUGH))
                docs = np.flatnonzero(sums * (1 + ROUGH) >= least - MARGIN)
            scores = total[docs] + self.common_parts(docs, columns[i][columns[i] >= 0])
            keep = (scores >= least - MARGIN) & (scores > 0)
            yield self.keys[docs[keep]], np.round(scores[keep], 9)


def best_of(keys: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((keys, -scores))[:k]
    return keys[first], scores[first]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The k best documents for the whole text of every query: query_id, rank, ``key``, score.

    A document does not find itself, that is, a row with the query's key.  Equal scores rank by
    key.  Each different word of a query counts once; rows of ``queries`` that share a key are one query.  Queries
    without words, or with words that no document has, return nothing; rows with a null key are left out;
    rows of ``docs`` that share a key are documents of their own.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shards = settle(_keyed(docs, key, text).mapInArrow(index_rows, INDEX))
    asked = _keyed(queries, key, text).mapInArrow(query_words, "query_id long, term long").distinct()
    n, words = shards.agg(F.sum("n"), F.sum("words")).first()
    if not words:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    found = shards.select(F.inline(F.arrays_zip("terms", "found"))).groupBy(F.col("terms").alias("term")).agg(F.sum("found").alias("df"))
    weight = F.log1p((n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = settle(asked.join(found, "term").groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("words")))
    groups = -(-(weighted.agg(F.sum(F.size("words"))).first()[0] or 1) // GROUP_WORDS)
    spread = shards.coalesce(2 * spark.sparkContext.defaultParallelism)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc"))
    parts = []
    for group in range(groups):
        visitors = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(groups)) == group)
        shared = spark.sparkContext.broadcast(_flat(visitors.toArrow()))
        best = spread.mapInArrow(visit(shared, words / n, k), "query_id long, doc long, score double")
        parts.append(settle(best.withColumn("rank", rank).where(F.col("rank") <= k)))
        shared.unpersist()
    return reduce(DataFrame.union, parts).select("query_id", "rank", F.col("doc").alias(key), "score")


def _keyed(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")


def query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each query."""
    for batch in batches:
        for first, values in text_slices(batch.column(1)):
            query, term, _, _ = word_counts(values)
            keys = batch.column(0).slice(first, len(values)).take(pa.array(query))
            yield pa.RecordBatch.from_arrays([keys, pa.array(term)], names=["query_id", "term"])


def _flat(queries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, where each query's words end, all words as places in the vocabulary (heavy ones first), the vocabulary and its weights."""
    lists = queries["words"].combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    words, sizes = lists.flatten(), lists.value_lengths().to_numpy(zero_copy_only=False)
    vocabulary, first, place = np.unique(words.field("term").to_numpy(), return_index=True, return_inverse=True)
    weights = words.field("weight").to_numpy()
    order = np.lexsort((-weights, np.repeat(np.arange(len(sizes)), sizes)))
    return queries["query_id"].to_numpy(), np.cumsum(sizes, dtype=np.int64), place[order].astype(np.int32), vocabulary, weights[first]


def visit(shared, mean: float, k: int):
    """Take a group of queries through the shards of a task; gives each query's k best documents there."""
    def run(batches):
        best = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: c[i].values.to_numpy() if name in ("terms", "found") else c[i].as_py() for name, c in zip(batch.schema.names, batch.columns)}
                ids, ends, words, vocabulary, weights = shared.value
                shard, starts = Shard(row, mean, vocabulary, weights), np.concatenate([[0], ends[:-1]])
                for first in range(0, len(ids), TOGETHER):
                    some = ids[first:first + TOGETHER].tolist()
                    asked = [words[a:b] for a, b in zip(starts[first:first + TOGETHER], ends[first:first + TOGETHER])]
                    for q, (more, new) in zip(some, shard.top(some, asked, [best[q][1] if q in best else NONE for q in some], k)):
                        if len(more):
                            keys, scores = best.get(q, (NONE.astype(np.int64), NONE))
                            best[q] = best_of(np.concatenate([keys, more]), np.concatenate([scores, new]), k)
        for q, (keys, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), q)), pa.array(keys), pa.array(scores)], schema=FOUND)
    return run
