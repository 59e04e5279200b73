"""Results that must hold every row: unlabelled vectors, odd rating values, words when none is blocked."""

from __future__ import annotations

import datetime

from tidepool.plans import ratings
from tidepool.streaming import words


def test_stratified_sample_finds_single_precision_values(spark, table_dir):
    rows = [(i, i, 3.7, i) for i in range(50)]
    d = table_dir(ratings=spark.createDataFrame(rows, "user_id long, movie_id long, rating float, rated_at long"))
    assert ratings.stratified_rating_sample(spark, d, {3.7: 0.1}).count() == 5


def test_blocklist_reports_zero_dropped_words(spark, table_dir):
    at = datetime.datetime(2026, 3, 2)
    schema = "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, msg_ts timestamp"
    d = table_dir(topic_messages=spark.createDataFrame([("sentences", 0, 0, None, "x y x", at)], schema))
    assert {r["word"]: r["count"] for r in words.blocklist_word_count(spark, d).collect()} == {"x": 2, "y": 1, None: 0}
