"""Quality rules whose limits come from the corpus itself.

Each document is measured (symbols, capitals, repeated words and lines, word length).  For every
language and source a quantile sketch of each measure is built and the sketches are merged upwards,
so a source with few documents is judged by its language, and that by the whole corpus.  A
document goes if a measure lies far above the middle half of its group.  As a group of which a quarter
or more is poor has a poor middle half too, its limits are held near those of its language and of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.corpus import map_texts, settle
from tidepool.llm.scan import Words, combine, mix

MEASURES = ("symbol_share", "capital_share", "mark_share", "repeat_share", "copied_line_share", "word_length")
BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: The narrowest spread that a measure's middle half counts as having.
LEAST_SPREAD = {"symbol_share": 0.02, "capital_share": 0.03, "mark_share": 0.05, "repeat_share": 0.05,
                "copied_line_share": 0.05, "word_length": 0.5}
#: The wider groups that hold a measure's limits; all other measures are held by both.  Scripts without spaces have long
#: words, so languages do not compare.  Some sources write good prose in capitals, so capitals are judged within a group.
HELD_BY = {"word_length": ("_first",), "capital_share": ()}


def _table(chars: bytes) -> np.ndarray:
    t = np.zeros(256, bool)
    t[list(chars)] = True
    return t


SYMBOLS, CAPITALS, MARKS = _table(b"#*$%&|<>"), _table(bytes(range(65, 91))), _table(b"!?")


def measure_texts(values: list[bytes]) -> list[np.ndarray]:
    """Words, code points in words, symbols, repeated lines, words in repeated three-word windows,
    lines with a word, capitals, exclamation and question marks; one number per text."""
    w = Words(values)
    n = len(values)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(total[w.bounds])

    stop = np.flatnonzero(w.data == 10)
    begin = np.concatenate([[0], stop[:-1] + 1])
    filled = np.concatenate([[0], np.cumsum(w.inside)])
    full = filled[stop] > filled[begin]
    begin, stop = begin[full], stop[full]
    line_text = np.searchsorted(w.bounds, begin, "right") - 1
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    _, first = np.unique(w.span_hashes(begin, stop) ^ salt[line_text], return_index=True)
    lines = np.bincount(line_text, minlength=n)
    copied = lines - np.bincount(line_text[first], minlength=n)
    text = w.text_of()
    repeated = np.zeros(len(w), bool)
    if len(w) > 2:
        whole = np.flatnonzero(text[2:] == text[:-2])
        _, which, counts = np.unique(combine(w.hashes(), 3)[whole] ^ salt[text[whole]], return_inverse=True, return_counts=True)
        again = whole[counts[which] > 1]
        for shift in range(3):
            repeated[again + shift] = True
    return [np.diff(w.per_text), per_text(w.inside & ((w.data & 0xC0) != 0x80)), per_text(SYMBOLS[w.data]), copied,
            np.bincount(text[repeated], minlength=n), lines, per_text(CAPITALS[w.data]), per_text(MARKS[w.data])]


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` with the counts and the shares that the rules judge, for every row of ``docs``."""
    counts = map_texts(docs, keep, text, BASE + ", _lines long, _capitals long, _marks long", lambda: measure_texts)
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = {"symbol_share": F.col("n_symbols") / words, "capital_share": F.col("_capitals") / chars,
              "mark_share": F.col("_marks") / words, "repeat_share": F.col("n_repeat_words") / words,
              "copied_line_share": F.col("n_dup_lines") / F.greatest("_lines", F.lit(1)), "word_length": F.col("word_chars") / words}
    return counts.withColumns(shares).drop("_lines", "_capitals", "_marks")


def limits(rows: DataFrame, groups: tuple[str, str], spread: float, least_rows: int, margin: float, accuracy: int = 2048) -> DataFrame:
    """Upper limit of each measure for every pair of ``groups`` (columns _g0, _g1).

    Sketches are built once per pair and merged for the wider groups.  A pair with fewer than
    ``least_rows`` documents takes the limits of its first group, and that those of all rows.  No limit exceeds
    that of a wider group in ``HELD_BY`` by more than ``margin`` times the measure's least spread.
    """
    sketches = settle(rows.groupBy(*(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)))
                      .agg(F.count(F.lit(1)).alias("_n"), *(F.kll_sketch_agg_double(m, F.lit(accuracy)).alias(m) for m in MEASURES)))

    def upper(m: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        return high + spread * F.greatest(high - low, F.lit(LEAST_SPREAD[m]))

    def wide(*keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(F.sum("_n").alias("_n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
        return merged.select(*keys, "_n", F.struct(*(upper(m).alias(m) for m in MEASURES)).alias("_limits"))

    pair = sketches.select("_g0", "_g1", "_n", F.struct(*(upper(m).alias(m) for m in MEASURES)).alias("_limits"))
    first = wide("_g0").select(F.col("_g0").alias("_h0"), F.col("_n").alias("_m"), F.col("_limits").alias("_first"))
    every = wide().select(F.col("_limits").alias("_all"))
    joined = pair.join(first, F.col("_g0").eqNullSafe(F.col("_h0"))).join(F.broadcast(every))  # ``every`` is one row

    def held(own: str, *wider: str) -> Column:
        def least(m: str) -> Column:
            above = [F.col(f"{w}.{m}") + margin * LEAST_SPREAD[m] for w in wider if w in HELD_BY.get(m, wider)]
            return F.least(f"{own}.{m}", *above) if above else F.col(f"{own}.{m}")
        return F.struct(*(least(m).alias(m) for m in MEASURES))

    chosen = F.when(F.col("_n") >= least_rows, held("_limits", "_first", "_all")).when(
        F.col("_m") >= least_rows, held("_first", "_all")).otherwise(F.col("_all"))
    return joined.select("_g0", "_g1", chosen.alias("_limits"))


def verdict(least_words: int) -> tuple[Column, Column]:
    """Whether a measured row fails the fixed rules, and whether it is within its group's limits."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m) <= F.col(f"_limits.{m}")
    return failed, F.coalesce(within, F.lit(True))


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, str] = ("lang", "source"),
                spread: float = 8.0, least_rows: int = 200, least_words: int = 50, margin: float = 4.0) -> DataFrame:
    """Every document's counts and whether it is kept.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    the measures.  ``base_failed``: fewer than ``least_words`` words, or over half of the words in
    repeated windows.  A null or empty text has zero counts and fails.  Null languages and sources
    form groups of their own.  Repeated rows are judged alike and all returned; an empty table gives
    an empty result.  Other columns of ``docs`` may have any names.
    """
    source = docs.select(F.col(key).alias("_key"), *(F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)), F.col(text).alias("_text"))
    rows = settle(measured(source, ["_key", "_k0", "_k1"], "_text"))
    found = limits(rows, ("_k0", "_k1"), spread, least_rows, margin)
    joined = rows.join(found, F.col("_k0").eqNullSafe(F.col("_g0")) & F.col("_k1").eqNullSafe(F.col("_g1")), "left")
    failed, within = verdict(least_words)
    return joined.select(F.col("_key").alias(key), *(c.split()[0] for c in BASE.split(", ")), failed.alias("base_failed"),
                         (~failed & within).alias("kept"), *MEASURES)


def numbered(docs: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns named by place, so that no name of theirs clashes, and the new names of ``columns``."""
    return docs.toDF(*(f"_c{i}" for i in range(len(docs.columns)))), [f"_c{docs.columns.index(c)}" for c in columns]


def keep_passing(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"), spread: float = 8.0,
                 least_rows: int = 200, least_words: int = 50, margin: float = 4.0) -> DataFrame:
    """The rows of ``docs`` that ``apply_rules`` keeps, with their columns unchanged."""
    plain, (text, *keys) = numbered(docs, text, *groups)
    found = limits(settle(measured(plain, keys, text)), tuple(keys), spread, least_rows, margin)
    failed, within = verdict(least_words)
    # A row of limits per group takes about 200 bytes.
    found = F.broadcast(found) if found.limit(20_001).count() <= 20_000 else found
    rows = measured(plain, plain.columns, text)
    joined = rows.join(found, F.col(keys[0]).eqNullSafe(F.col("_g0")) & F.col(keys[1]).eqNullSafe(F.col("_g1")), "left")
    return joined.where(~failed & within).select(*plain.columns).toDF(*docs.columns)
