"""Sampling sizes, model quality bars and approximate joins against exact answers (sf0.01)."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidepool.operators.sampling import bucket_sample, exact_stratified_sample
from tidepool.plans import  listening, ratings


def test_exact_stratified_sizes_and_repeatability(spark):
    rows = [(i, "a" if i % 10 else "b", None if i % 7 == 0 else 1.0) for i in range(5000)] + [(1, "a", 1.0)] * 50
    df = spark.createDataFrame(rows, "id long, s string, x double")
    fr = {"a": 0.1, "b": 0.35}
    got = exact_stratified_sample(df, "s", fr, seed=3, buckets=64)
    sizes = Counter(r["s"] for r in got.collect())
    n = Counter(r[1] for r in rows)
    assert sizes == {k: math.ceil(fr[k] * n[k]) for k in n}
    again = exact_stratified_sample(df, "s", fr, seed=3, buckets=64)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))


def test_bucket_sample_users(spark):
    df = spark.createDataFrame([(0, "Nat"), (2, "Joe"), (3, "Kay"), (4, "Ann"), (-3, "Neg")], "id int, name string")
    assert sorted(r["id"] for r in bucket_sample(df, 1, 4, "id").collect()) == [0, 4]
    assert sorted(r["id"] for r in bucket_sample(df, 2, 4, "id").collect()) == [-3]


def test_frequent_sets_on_small_baskets(spark, table_dir):
    # user 1 plays 1,2,5; user 2 plays 1,2,3,5; user 3 plays 1,2
    lines = [f"{u} {t} 1 0 0" for u, ts in [(1, [1, 2, 5]), (2, [1, 2, 3, 5]), (3, [1, 2])] for t in ts]
    d = table_dir(listen_lines=spark.createDataFrame([(l,) for l in lines], "line string"))
    sets = {tuple(r["items"]): r["freq"] for r in listening.frequent_track_sets(spark, d, 0.5).collect()}
    assert len(sets) == 7 and sets[(1, 2)] == 3 and sets[(1, 2, 5)] == 2
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"] for r in listening.track_association_rules(spark, d).collect()}
    assert rules[((5,), (1,))] == 1.0 and abs(rules[((1,), (5,))] - 2 / 3) < 1e-12


def _planted_embeddings(spark, n=600, dims=8, seed=4):
    """Made-up vectors whose label is the index of their largest coordinate (a learnable signal)."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims)).astype("float32")
    rows = [(i, [float(v) for v in x[i]], int(np.argmax(x[i]))) for i in range(n)]
    rows.append((n, None, 1))
    rows.append((n + 1, [0.5] * dims, None))
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_als_learns_planted_low_rank_ratings(spark, table_dir):
    # Made-up ratings from a rank-2 model, so a factorisation has something to find.
    rng = np.random.default_rng(8)
    u, m = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    rows = []
    for i in range(60):
        for j in rng.choice(40, size=25, replace=False):
            r = float(np.clip(np.round((3 + u[i] @ m[j]) * 2) / 2, 0.5, 5.0))
            rows.append((1000 + i, 1 + int(j), r, 1_700_000_000 + len(rows)))
    rows.append((1000, 1, None, 1))
    d = table_dir(ratings=spark.createDataFrame(rows, "user_id long, movie_id long, rating float, rated_at long"))
    df = ratings.latest_ratings(ratings.ratings(spark, d))
    train, test = ratings._split(df)
    model = ratings.fit_als(train)
    scored = model.transform(test.select(F.col("user_id").cast("int").alias("user"), F.col("movie_id").cast("int").alias("item"),
                                         "rating")).collect()
    mean = train.agg(F.avg("rating")).first()[0]
    rmse = math.sqrt(sum((r["prediction"] - r["rating"]) ** 2 for r in scored) / len(scored))
    base = math.sqrt(sum((mean - r["rating"]) ** 2 for r in scored) / len(scored))
    assert rmse < base
    recs = ratings.als_recommendations(spark, d).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    assert len(by_user) == 60
    for lst in by_user.values():
        lst.sort()
        assert [k for k, _ in lst] == list(range(1, 11))
        assert all(a[1] >= b[1] for a, b in zip(lst, lst[1:]))
