"""Scores at every threshold and telling words, against plain definitions on small made-up documents."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidepool.functions.text import lower_words
from tidepool.operators import joins, metrics
from tidepool.operators.ranking import with_running_totals
from tidepool.plans import document_quality


@pytest.fixture(scope="module")
def rows():
    """Good documents favour some words.  There are ties, null texts, null labels and documents without a label."""
    rng = random.Random(4)
    made = []
    for i in range(240):
        good = rng.random() < 0.6
        words = rng.choices(["alpha", "Beta", "gamma", "x", "y"] if good else ["spam", "x", "y", "Alpha"], k=rng.randint(1, 12))
        made.append((i, rng.choice([" ", "\t", "\n "]).join(["all", *words]), int(good) if i % 17 else None))
    return [*made, (500, None, 1), (505, None, 0), (510, "", 1), (515, "", 0)]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quality"))
    spark.createDataFrame([(i, t, "en", "s") for i, t, _ in rows] + [(900, "not labelled", "en", "s")],
                          "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, _, q in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_threshold_follows_from_the_scores(spark, data_dir, rows, tmp_path):
    output = str(tmp_path / "out")
    got = document_quality.quality_score_thresholds(spark, data_dir, output).collect()
    scored = [(r["score"], r["quality"]) for r in got]
    assert {r["doc_id"]: r["quality"] for r in got} == {i: q for i, _, q in rows if i % 5 == 0 and q is not None}
    positives, negatives = sum(q for _, q in scored), sum(1 - q for _, q in scored)
    for r in got:
        above = [q for s, q in scored if s >= r["score"]]
        p, c, wrong = sum(above) / len(above), sum(above) / positives, (len(above) - sum(above)) / negatives
        f1, f2 = ((1 + b) * p * c / (b * p + c) if p + c else 0 for b in (1, 4))
        assert [r[k] for k in ("precision", "recall", "false_positive_rate", "f1", "f2")] == pytest.approx([p, c, wrong, f1, f2], abs=1e-12)
    wins = sum((a > b) + (a == b) / 2 for a, q in scored if q for b, u in scored if not u) / positives / negatives
    areas = spark.read.parquet(f"{output}/areas").first()
    assert areas["area_under_roc"] == pytest.approx(wins) and wins > 0.7 and 0.5 < areas["area_under_pr"] <= 1
    again = PipelineModel.load(f"{output}/model").transform(
        spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("words", lower_words(F.coalesce("text", F.lit("")))))
    scores = {r[0]: r[1] for r in again.select("doc_id", vector_to_array("probability")[1]).collect()}
    assert all(scores[r["doc_id"]] == r["score"] for r in got)


def test_areas_of_a_curve_checked_by_hand(spark):
    """Thresholds 3, 2 and 1 take 1, 3 and 4 rows with 1, 2 and 2 hits."""
    df = spark.createDataFrame([(3.0, 1), (2.0, 1), (2.0, 0), (1.0, 0), (None, 1), (1.0, None)], "score double, label int")
    counts = metrics.threshold_counts(df)
    assert sorted((r["threshold"], r["predicted"], r["hits"]) for r in counts.collect()) == [(1.0, 4, 2), (2.0, 3, 2), (3.0, 1, 1)]
    assert metrics.curve_areas(counts) == pytest.approx((7 / 8, 1 / 2 + 1 / 2 * (1 + 2 / 3) / 2))
    assert metrics.best_threshold(df) == 2.0 and metrics.best_threshold(df.where("false")) is None
    assert metrics.curve_areas(metrics.threshold_counts(df.where("label = 1"))) == (None, 1.0)


def test_running_totals_cross_partitions_and_keep_ties_together(spark):
    values = [i % 7 for i in range(200)] + [3] * 300
    df = spark.createDataFrame([(v, 1) for v in values], "v int, one int").repartition(9)
    got = with_running_totals(df, [F.col("v").desc()], {"seen": "one"})
    assert got.columns == ["v", "one", "seen"] and got.count() == 500
    assert {(r["v"], r["seen"]) for r in got.distinct().collect()} == {(v, sum(w >= v for w in values)) for v in values}
    plan = got._jdf.queryExecution().toString()
    assert "hashpartitioning(_pid" in plan


@pytest.mark.parametrize("k", [3, 50])
def test_quality_words_equal_counting_tables(spark, data_dir, rows, tmp_path, k):
    documents = [(i, [w for w in re.split("[ \t\n\r\f]+", (t or "").lower()) if w], q) for i, t, q in rows if q is not None]
    n, good = len(documents), sum(q for *_, q in documents)
    with_word = collections.Counter(w for _, ws, _ in documents for w in set(ws))
    good_with = collections.Counter(w for _, ws, q in documents for w in set(ws) if q)
    expected = []
    for w, a in with_word.items():
        table = [[good_with[w], a - good_with[w]], [good - good_with[w], n - good - a + good_with[w]]]
        sums = [(sum(table[i]) * (table[0][j] + table[1][j]) / n, table[i][j]) for i in (0, 1) for j in (0, 1)]
        expected.append((-round(sum((o - e) ** 2 / e for e, o in sums), 6), w, a, good_with[w]))
    output = str(tmp_path / "out")
    got = [tuple(r) for r in document_quality.quality_words(spark, data_dir, k, output).collect()]
    best = sorted(expected)[:k]
    assert [g[:4] for g in got] == [(i + 1, *b[1:]) for i, b in enumerate(best)]
    assert [g[4] for g in got] == pytest.approx([-b[0] for b in best], abs=2e-6)
    chosen = {b[1] for b in best}
    reduced = {r["doc_id"]: r["words"] for r in spark.read.parquet(output).collect()}
    assert reduced == {i: [w for w in ws if w in chosen] for i, ws, _ in documents}


def test_join_by_count_covers_rare_and_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 4)
    values = [1] * 50 + [2] * 20 + [3, 4, 5, None]
    table = spark.createDataFrame([(k, values.count(k)) for k in (1, 2, 3, 4, 9)], "k int, n long")
    got = joins.join_by_count(spark.createDataFrame([(v,) for v in values], "k int"), table, "k", "n")
    assert collections.Counter(r["k"] for r in got.collect()) == {1: 50, 2: 20, 3: 1, 4: 1}
