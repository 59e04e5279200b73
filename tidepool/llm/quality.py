"""Quality classifier learnt from trusted good documents and unlabelled text alone.

Positive-unlabelled learning: the risk of a classifier on good and bad text is written with
good examples, unlabelled text and the share of good text (the class prior), and its part for bad text
is kept from turning negative.  Documents are described by how far their measures lie out in the
corpus.  Every document counts: documents with the same description form a cell, of which there
are at most ``(len(QUANTILES) + 2) ** len(MEASURES)``, and the fit sees the cells' counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.corpus import settle
from tidepool.llm.rules import measured, numbered

MEASURES = ("symbol_share", "capital_share", "mark_share", "repeat_share", "word_length")
QUANTILES = (0.5, 0.75, 0.85, 0.9, 0.95)


class Model(NamedTuple):
    """``edges`` and ``weights`` by measure: a value's bin is the number of edges below it."""

    edges: dict[str, list[float]]
    weights: dict[str, list[float]]
    bias: float
    prior: float

    def score(self) -> Column:
        """Probability that a row with the measures is good text."""
        total = F.lit(self.bias)
        for m in self.edges:
            total += F.get(F.array(*map(F.lit, self.weights[m])), bin_of(m, self.edges[m]))
        return 1 / (1 + F.exp(-total))


def bin_of(measure: str, edges: list[float]) -> Column:
    return sum((F.when(F.col(measure) > e, 1).otherwise(0) for e in edges), F.lit(0))


def _minimise(gradient, size: int, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Adam from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def estimate_prior(x: np.ndarray, good: np.ndarray, every: np.ndarray, decay: float) -> float:
    """Share of good text in all text.

    Where no bad text falls, all text is as dense as the share times good text.  Cells are ordered by
    how typical of good examples they are, and the least ratio of the two masses over a leading part
    with at least a tenth of the good examples is taken.
    """
    def gradient(w):
        p = _sigmoid(x @ w)
        return x.T @ (every * p - good * (1 - p)) + decay * w
    order = np.argsort(-(x @ _minimise(gradient, x.shape[1])), kind="stable")
    a, b = np.cumsum(good[order]), np.cumsum(every[order])
    return float(np.clip((b / np.maximum(a, 1e-12))[a >= 0.1].min(), 0.01, 0.99))


def fit_cells(bins: np.ndarray, good: np.ndarray, every: np.ndarray, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights (of every bin of every measure, then the bias) that minimise the non-negative risk, and the prior.

    ``bins`` has a row per cell, ``good`` and ``every`` the cell's trusted good documents and all documents.
    """
    width = len(QUANTILES) + 1
    x = np.zeros((len(bins), bins.shape[1] * width + 1))
    x[:, -1] = 1
    for i in range(bins.shape[1]):
        x[np.arange(len(bins)), i * width + bins[:, i]] = 1
    good, every = good / good.sum(), every / every.sum()
    prior = estimate_prior(x, good, every, decay)

    def gradient(w):
        z = x @ w
        p = _sigmoid(z)
        as_bad = np.logaddexp(0, z)
        bad_risk = every @ as_bad - prior * (good @ as_bad)
        of_bad = x.T @ ((every - prior * good) * p)
        if bad_risk < 0:
            return -of_bad
        return of_bad - prior * (x.T @ (good * (1 - p))) + decay * w
    return _minimise(gradient, x.shape[1]), prior


def fit(rows: DataFrame, trusted: DataFrame, key: str) -> Model:
    """Fit to ``rows``, which have the measures; ``trusted`` holds the keys of good documents.

    Raises ValueError if no trusted document is among the rows.
    """
    edges = rows.agg(*(F.percentile_approx(m, F.array(*map(F.lit, QUANTILES)), F.lit(10000)).alias(m) for m in MEASURES)).first()
    edges = {m: sorted(set(edges[m] or [])) for m in MEASURES}
    marked = rows.join(trusted.select(F.col(key), F.lit(1).alias("_good")).where(F.col(key).isNotNull()).distinct(), key, "left")
    cells = marked.groupBy(*(bin_of(m, edges[m]).alias(m) for m in MEASURES)).agg(
        F.count("_good").alias("_good"), F.count(F.lit(1)).alias("_all")).orderBy(*MEASURES).collect()
    table = np.array([tuple(c) for c in cells], np.int64).reshape(-1, len(MEASURES) + 2)
    if not table[:, -2].sum():
        raise ValueError("no trusted document is among the rows to learn from")
    w, prior = fit_cells(table[:, :-2], table[:, -2].astype(float), table[:, -1].astype(float))
    width = len(QUANTILES) + 1
    return Model(edges, {m: w[i * width:(i + 1) * width].tolist() for i, m in enumerate(MEASURES)}, float(w[-1]), prior)


def score_documents(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for better text) of every whole text.

    Only ``text`` enters a score.  ``trusted`` has the keys of documents known to be good.  Null and empty
    texts are scored as texts without words; repeated rows get equal scores.  An empty ``docs`` gives an
    empty result.
    """
    rows = settle(measured(docs.select(F.col(key), F.col(text)), [key], text))
    if rows.isEmpty():
        return rows.select(key, F.lit(0.0).alias("score"))
    return rows.select(key, fit(rows, trusted, key).score().alias("score"))


def keep_good(docs: DataFrame, trusted: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with their columns unchanged."""
    plain, (own_key, text) = numbered(docs, key, text)
    rows = settle(measured(plain, [own_key], text))
    if rows.isEmpty():
        return docs
    model = fit(rows, trusted.select(F.col(key).alias(own_key)), own_key)
    return measured(plain, plain.columns, text).where(model.score() >= least).select(*plain.columns).toDF(*docs.columns)
