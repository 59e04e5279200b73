"""Recommendations for ids that need all 64 bits."""

from __future__ import annotations

import pytest

from tidepool.plans import ratings

USERS, MOVIES = 2**63 - 40, -(2**63)


@pytest.fixture
def folder(spark, table_dir):
    rows = [(USERS + u, MOVIES + m, float((u % 5 + 1) * (m % 2 + 1)) / 2, u + m) for u in range(30) for m in range(25)]
    return table_dir(ratings=spark.createDataFrame(rows, "user_id long, movie_id long, rating float, rated_at long"))


def test_every_user_gets_movies(spark, folder):
    got = ratings.als_recommendations(spark, folder, k=3).collect()
    assert sorted((r.user_id, r.rank) for r in got) == [(USERS + u, i) for u in range(30) for i in (1, 2, 3)]
    # Movies of odd numbers are rated twice as high.
    assert all(0 <= r.movie_id - MOVIES < 25 and (r.movie_id - MOVIES) % 2 for r in got)


def test_every_movie_gets_users(spark, folder):
    got = ratings.als_movie_audiences(spark, folder, k=3).collect()
    assert sorted((r.movie_id, r.rank) for r in got) == [(MOVIES + m, i) for m in range(25) for i in (1, 2, 3)]
    assert all(0 <= r.user_id - USERS < 30 for r in got)


def test_ranking_metrics(spark, folder):
    got = {r.metric: r.value for r in ratings.recommendation_ranking_metrics(spark, folder, liked=2.0).collect()}
    assert set(got) == {"precision_at_k", "ndcg_at_k", "map"} and all(0 <= v <= 1 for v in got.values())
