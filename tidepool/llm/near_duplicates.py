"""Near-duplicate documents by tensored MinHash banding, every link confirmed on full shingle sets.

Two small collections of half keys are computed for each document, each half key from two minimum
hashes.  Every pair of a half key of the first and one of the second collection is the key of one
table, so ``m`` half keys a side give ``m * m`` tables for ``4 * m`` hashes instead of ``4 * m * m``.  Documents with
similarity s share a table unless one collection has no half key in common, which has a
probability of about ``2 * (1 - s * s) ** m``: 2 in 100,000 at s = 0.85 for m = 9.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.corpus import map_texts, settle
from tidepool.llm.graph import components
from tidepool.llm.scan import Words, combine, mix
from tidepool.session import ship_library

SHINGLE = 5
#: Each set also has a parity sketch of so many 64-bit words.  A shingle flips one bit, so two sketches
#: differ in no more bits than their sets differ in shingles: a pair can be ruled out, never wrongly.
SKETCH_WORDS = 32


def shingle_sets(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the end of each text's part.

    Words are compared without regard to the case of A-Z.  A text with fewer words than a shingle
    has its whole sequence as its one shingle; one without words has none.
    """
    w = Words(values, lower=True)
    hashes, counts = w.hashes(), np.diff(w.per_text)
    full = combine(hashes, SHINGLE)
    short = {n: combine(hashes, n) for n in range(1, SHINGLE) if (counts == n).any()}
    sets = []
    for at, n in zip(w.per_text.tolist(), counts.tolist()):
        if n >= SHINGLE:
            sets.append(np.unique(full[at:at + n - SHINGLE + 1]))
        elif n:
            sets.append(short[n][at:at + 1])
        else:
            sets.append(full[:0])
    return np.concatenate(sets), np.cumsum([len(s) for s in sets])


def signatures(values: list[bytes], half_keys: int) -> list:
    """Set size, two fingerprints of the whole set, both collections of half keys and the parity sketch of each text."""
    flat, ends = shingle_sets(values)
    sizes = np.diff(ends, prepend=0)
    filled = np.flatnonzero(sizes)
    first = (ends - sizes)[filled]
    total, folded = np.zeros(len(values), np.uint64), np.zeros(len(values), np.uint64)
    keys = np.zeros((len(values), 2 * half_keys), np.uint64)
    if len(filled):
        total[filled] = np.add.reduceat(mix(flat), first)
        folded[filled] = np.bitwise_xor.reduceat(flat, first)
        factors = mix(np.arange(1, 8 * half_keys + 1, dtype=np.uint64)).reshape(-1, 2)
        least = [np.minimum.reduceat(flat * (a | np.uint64(1)) + b, first) for a, b in factors]
        for i in range(2 * half_keys):
            keys[filled, i] = mix(least[2 * i] * np.uint64(0x9FB21C651E98DF25) + least[2 * i + 1])
    sketch = np.zeros(len(values) * SKETCH_WORDS, np.uint64)
    if len(flat):
        word = np.repeat(np.arange(len(values)), sizes) * SKETCH_WORDS + (flat >> np.uint64(59)).astype(np.int64)
        start = np.flatnonzero(np.diff(word, prepend=-1))
        sketch[word[start]] = np.bitwise_xor.reduceat(np.uint64(1) << (flat >> np.uint64(53) & np.uint64(63)), start)

    def lists(flat_values: np.ndarray) -> pa.ListArray:
        bounds = np.arange(len(values) + 1) * (flat_values.size // len(values))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), np.ascontiguousarray(flat_values).reshape(-1).view(np.int64))

    return [sizes, total.view(np.int64), folded.view(np.int64), lists(keys[:, :half_keys]), lists(keys[:, half_keys:]), lists(sketch)]


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least ``percent`` hundredths.

    ``docs`` has _key and _text; only texts that occur in a pair are cut into shingles.
    """
    ship_library(docs.sparkSession)
    wanted = pairs.select(F.col("a").alias("_key")).union(pairs.select(F.col("b").alias("_key"))).distinct()

    def make():
        def work(values: list[bytes]):
            flat, ends = shingle_sets(values)
            return [[flat[e - n:e].tobytes() for e, n in zip(ends, np.diff(ends, prepend=0))]]
        return work

    sets = settle(map_texts(docs.join(wanted, "_key", "left_semi"), ["_key"], "_text", "_set binary", make))

    def compare(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    of_a, of_b = (sets.select(F.col("_key").alias(k), F.col("_set").alias(f"_{k}")) for k in "ab")
    schema = type(pairs.schema)([pairs.schema["a"], pairs.schema["b"]])
    return settle(pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "_a", "_b").mapInArrow(compare, schema))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are not in one group yet, with both groups."""
    of_a, of_b = (groups.select(F.col("node").alias(k), F.col("component").alias(f"_{k}")) for k in "ab")
    placed = pairs.join(of_a, "a", "left").join(of_b, "b", "left").withColumns({"_a": F.coalesce("_a", "a"), "_b": F.coalesce("_b", "b")})
    return placed.where("_a != _b").select("a", "b", "_d", F.least("_a", "_b").alias("_low"), F.greatest("_a", "_b").alias("_high"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85, half_keys: int = 9) -> DataFrame:
    """Group documents that are linked, directly or through others, by a similarity of their shingle sets.

    Returns ``key``, n_shingles, component_id (the smallest key of the group) and kept (whether the document
    is that one), a row for each row of ``docs``.  Null, empty and blank texts have no shingles and stand
    alone, as do rows with a null key.  Rows that share a key and a text are one document.

    Equal sets are joined first and take part as one.  In each table a document is then compared with
    the smallest of its bucket.  Where a bucket still holds several groups, the sketches of documents of
    different groups are compared, and of the pairs that may be linked those that could still join groups are
    confirmed.
    """
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = settle(map_texts(source, ["_key"], "_text", "n_shingles long, _f long, _g long, _a array<long>, _b array<long>, _p array<long>",
                             lambda: lambda values: signatures(values, half_keys)))
    same = ["n_shingles", "_f", "_g"]
    classes = settle(found.where("n_shingles > 0 and _key is not null").groupBy(*same)
                     .agg(F.min("_key").alias("_first"), F.min_by(F.struct("_a", "_b", "_p"), "_key").alias("_s")))
    sides = F.sequence(F.lit(0), F.lit(half_keys - 1))
    tables = F.flatten(F.transform(sides, lambda i: F.transform(sides, lambda j: F.xxhash64(i, j, F.get("_s._a", i), F.get("_s._b", j)))))
    # Exchanged by bucket once, for the smallest documents and for the members.
    buckets = classes.select(F.explode(tables).alias("_bucket"), F.col("_first").alias("a"), F.col("n_shingles").alias("n")).repartition("_bucket")
    hubs = buckets.groupBy("_bucket").agg(F.min(F.struct("a", "n")).alias("_hub"), F.count(F.lit(1)).alias("_c")).where("_c > 1")
    members = settle(buckets.join(hubs, "_bucket").select("_bucket", "a", "n", F.col("_hub.a").alias("b"), F.col("_hub.n").alias("m")))

    def possible(n: str, m: str):
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    links = confirm(settle(members.where(F.col("a") != F.col("b")).where(possible("n", "m")).select("a", "b").distinct()), source, percent)
    groups = components(links)
    placed = members.where(F.col("a") != F.col("b")).join(groups, F.col("a") == F.col("node"), "left").select(
        "_bucket", "a", "n", F.coalesce("component", "a").alias("_c"))
    open_ = placed.groupBy("_bucket").agg(F.min("_c").alias("_low"), F.max("_c").alias("_high")).where("_low < _high")
    # Sharing a table means sharing a half key, so the documents of open buckets meet again by half key.
    left = placed.join(open_.select("_bucket"), "_bucket", "left_semi").select("a", "_c").distinct()
    sketched = classes.select(F.col("_first").alias("a"), F.col("n_shingles").alias("n"), F.col("_s._a").alias("_half"),
                              *(F.get("_s._p", F.lit(i)).alias(f"_p{i}") for i in range(SKETCH_WORDS)))
    left = settle(left.join(sketched, "a")).select("*", F.posexplode("_half").alias("_side", "_key")).drop("_half")
    x, y = left.alias("x"), left.alias("y")
    differing = reduce(add, (F.bit_count(F.col(f"x._p{i}").bitwiseXOR(F.col(f"y._p{i}"))) for i in range(SKETCH_WORDS)))
    close = (100 + percent) * differing <= (100 - percent) * (F.col("x.n") + F.col("y.n"))
    meet = (F.col("x._side") == F.col("y._side")) & (F.col("x._key") == F.col("y._key"))
    apart = meet & (F.col("x.a") > F.col("y.a")) & (F.col("x._c") != F.col("y._c"))
    rest = settle(x.join(y, apart & possible("x.n", "y.n") & close).select(
        F.col("x.a").alias("a"), F.col("y.a").alias("b"), differing.alias("_d")).distinct())
    # The closest pair of each two groups goes first: where it is linked, the groups' other pairs need no look.
    for closest in (True, False):
        if rest.isEmpty():
            break
        pairs = _between_groups(rest, groups)
        if closest:
            pairs = pairs.groupBy("_low", "_high").agg(F.min_by(F.struct("a", "b"), F.struct("_d", "a", "b")).alias("_p")).select("_p.*")
        links = links.union(confirm(settle(pairs.select("a", "b")), source, percent))
        groups = components(links)
    final = classes.join(groups, F.col("_first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "_first").alias("component_id"))
    joined = found.select("_key", *same).join(final, same, "left")
    component = F.when(F.col("_key").isNotNull(), F.coalesce("component_id", "_key"))
    return joined.select(F.col("_key").alias(key), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("_key") == component, F.lit(True)).alias("kept"))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that another one of their group stands for.

    Rows that share a key are told apart by their texts; of those that share both, one stays.  Rows with a null key stay.
    """
    repeated = settle(docs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col(key).alias("_again")))
    if not repeated.isEmpty():
        marked = docs.join(repeated, F.col(key) == F.col("_again"), "left")
        name = F.col(key).cast("string")
        named = marked.withColumn("_row", F.when(F.col("_again").isNull(), name).otherwise(F.concat_ws(" ", name, F.sha2(F.coalesce(text, F.lit("")), 256))))
        single, several = named.where("_again is null"), named.where("_again is not null").dropDuplicates(["_row"])
        return _without_copies(single.unionByName(several).drop("_again"), "_row", text, options).select(docs.columns)
    return _without_copies(docs, key, text, options)


def _without_copies(docs: DataFrame, key: str, text: str, options: dict) -> DataFrame:
    gone = settle(near_duplicates(docs, key, text, **options).where("not kept").select(key).distinct())
    few = gone.limit(1_000_001).count() <= 1_000_000  # 8 MB of keys
    return docs.join(F.broadcast(gone) if few else gone, key, "left_anti")
