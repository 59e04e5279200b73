"""The best items by factors are those of the model's own search."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.plans import ratings


def test_best_items_match_the_models_own(spark, monkeypatch):
    train = spark.range(3000).select((F.col("id") % 60).alias("user_id"), (F.col("id") * 7 % 101).alias("movie_id"),
                                     (F.xxhash64("id") % 5 + 5).cast("float").alias("rating"))
    model = ratings.fit_als(train)
    monkeypatch.setattr(ratings, "AT_ONCE", 4)
    got = {(r.id, r.rank): r for r in ratings.best_items(model.userFactors, model.itemFactors, 5).collect()}
    own = {(r.user, i): x for r in model.recommendForAllUsers(5).collect() for i, x in enumerate(r.recommendations, 1)}
    assert set(got) == set(own) and len(got) == 300
    assert all(abs(got[at].score - own[at].rating) < 1e-4 for at in own)
    assert sum(got[at].item == own[at]["item"] for at in own) >= 298


def test_few_items_are_all_returned(spark):
    factors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<float>")
    got = [tuple(r) for r in ratings.best_items(factors, factors, 5).orderBy("id", "rank").collect()]
    assert got == [(1, 1, 1, 1.0), (1, 2, 2, 0.0), (2, 1, 2, 1.0), (2, 2, 1, 0.0)]
