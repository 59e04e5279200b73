"""Set phrases of a corpus: neighbouring words that stand together far more often than apart.

Word runs are counted by 64-bit fingerprints, one length at a time.  A run can only be frequent if it begins and
ends with a frequent run that is one word shorter, so most long runs are never sent.  Fingerprints may collide, which
can only raise a count.  A last pass therefore reads the text of the runs that seem frequent and counts them by it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.corpus import settle
from tidepool.llm.scan import Words, among, combine, text_slices
from tidepool.operators.joins import join_by_count
from tidepool.operators.ranking import top_n_per_group
from tidepool.session import ship_library

#: Phrases never cross a break; words stand between blanks.
BREAKS, BLANKS = b".,;:!?\n\x0b\f\r", b" \t"
#: Size of the set of frequent fingerprints that every task gets (16 MB).  A fuller set lets more rare runs pass, which
#: costs time but changes no result.
FILTER_BITS = 1 << 27


class Runs:
    """The words of some texts with the fingerprint of every run of up to some length."""

    def __init__(self, values: list[bytes], languages: pa.Array):
        self.words = Words(values, lower=True, separators=BREAKS + BLANKS)
        self.piece = np.cumsum(among(BREAKS)[self.words.data])[self.words.start]
        self.language = languages.dictionary_encode()
        names = self.language.dictionary.to_pylist()
        seeds = np.array([int.from_bytes(hashlib.sha256(n.encode()).digest()[:8], "little") for n in names] or [0], np.uint64)
        self.language_of = self.language.indices.to_numpy()[self.words.text_of()]
        self.hashes = self.words.hashes() ^ seeds[self.language_of]

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``length`` words within a piece."""
        last = len(self.words) - length + 1
        start = np.flatnonzero(self.piece[:max(0, last)] == self.piece[length - 1:]) if last > 0 else np.zeros(0, np.int64)
        return start, combine(self.hashes, length)[start]

    def counted(self, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints, and their counts, of runs that begin and end with a shorter frequent run."""
        start, prints = self.of_length(length)
        if length > 1:
            shorter = _contains(frequent, combine(self.hashes, length - 1))
            prints = prints[shorter[start] & shorter[start + 1]]
        return np.unique(prints, return_counts=True)

    def read(self, length: int, frequent: np.ndarray) -> pa.Table:
        """Language, text and count of the runs whose fingerprints are frequent."""
        start, prints = self.of_length(length)
        start = start[_contains(frequent, prints)]
        size = self.words.end - self.words.start
        ends = np.concatenate([[0], np.cumsum(size)])
        letters = self.words.data[self.words.inside]
        words = pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
        parts = [words.take(pa.array(start + i)) for i in range(length)]
        text = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        rows = pa.table({"lang": self.language_of[start], "phrase": text})
        return rows.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])


def _contains(frequent: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints & np.uint64(8 * len(frequent) - 1)
    return (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
    for batch in batches:
        for first, values in text_slices(batch.column(1)):
            yield Runs(values, batch.column(0).slice(first, len(values)))


def _fingerprint_set(prints: DataFrame, bits: int) -> np.ndarray:
    """One bit for the last digits of each fingerprint; at most ``bits`` / 8 bytes reach the driver, in blocks of 4 KB."""
    place = F.col("print").bitwiseAND(F.lit(bits - 1)) + 1
    blocks = prints.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    members = np.zeros(bits // 8, np.uint8)
    for block, content in blocks.collect():
        members[(block - 1) * 4096:block * 4096] = np.frombuffer(content, np.uint8)[:len(members)]
    return members


def frequent_runs(docs: DataFrame, longest: int = 4, least: int = 30, text: str = "text", lang: str = "lang",
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """lang, length, phrase and n of all runs of up to ``longest`` words that occur ``least`` times or more in a language.

    A row of length 0 holds the number of words of its language.  A null language is ``und``; null and empty texts
    have no words.  Each row counts, repeated ones too.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    frequent = np.zeros(filter_bits // 8, np.uint8)
    for length in range(1, longest + 1):
        known = spark.sparkContext.broadcast(frequent)

        def count(batches, length=length, known=known):
            for runs in _slices(batches):
                prints, n = runs.counted(length, known.value)
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], names=["print", "n"])

        counts = source.mapInArrow(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
        frequent = frequent | _fingerprint_set(counts.where(F.col("n") >= least), filter_bits)
    known = spark.sparkContext.broadcast(frequent)

    def read(batches):
        names = ["lang", "length", "phrase", "n"]
        for runs in _slices(batches):
            languages = runs.language.dictionary
            per_language = np.bincount(runs.language_of, minlength=len(languages))
            yield pa.RecordBatch.from_arrays([languages, pa.array(np.zeros(len(languages), np.int32)), pa.array([""] * len(languages)), pa.array(per_language)], names=names)
            for length in range(1, longest + 1):
                for batch in runs.read(length, known.value).to_batches():
                    yield pa.RecordBatch.from_arrays([languages.take(batch["lang"]), pa.array(np.full(len(batch), length, np.int32)),
                                                      batch["phrase"].cast(pa.string()), batch["count_all"]], names=names)

    found = source.mapInArrow(read, "lang string, length int, phrase string, n long")
    return found.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("length") == 0))


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with a, and l, r and score of the cut at which they hold together least."""
    parts = phrases.where("length > 0")
    cuts = parts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - length)"))
    # A part has at least as many occurrences as the phrases with it, so its count bounds their number.
    cuts = join_by_count(cuts, parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"], "l")
    cuts = join_by_count(cuts, parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"], "r")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """The highest count (``longer``) among the phrases that hold each phrase of two words or more."""
    longer = phrases.where("length > 2").select("lang", "n", "length", F.split("phrase", " ").alias("words"), F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
    inner = longer.select("lang", "n", "words", "size", F.explode(F.expr("sequence(1, length - size + 1)")).alias("at"))
    return inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, covered_percent: int = 80,
                 text: str = "text", lang: str = "lang", filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a, l and r are the occurrences of the phrase, of its first part and of the rest, n those of all words.  The
    score is 2,000,000 * a / (l + r), rounded down, at the cut where it is lowest.  A phrase is left out if a longer one that
    contains it occurs at least ``covered_percent`` percent as often.  Ties go to the higher a, then to the smaller phrase.
    Texts are compared with A-Z in lower case; for odd rows see ``frequent_runs``.
    """
    phrases = settle(frequent_runs(docs, longest, least, text, lang, filter_bits))
    own = _scored(phrases).join(_covered(phrases), ["lang", "phrase"], "left")
    own = own.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).drop("longer")
    order: list[Column] = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = top_n_per_group(own, ["lang"], order, top)
    words = phrases.where("length = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
