"""Stream jobs give the same result when the older half of their input arrives in a second file."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.streaming import clicks, topics, trades, words

JOBS = [
    (words.running_word_count, "topic_messages", "msg_ts"),
    (words.windowed_word_count, "topic_messages", "msg_ts"),
    (topics.fan_out_feed, "topic_messages", "msg_ts"),
    (trades.sliding_trade_stats, "trades", "trade_ts"),
    (clicks.sessionize_click_stream, "click_log", "ts_ms"),
    (clicks.session_summaries, "click_log", "ts_ms"),
]


@pytest.mark.parametrize(("job", "table", "time"), JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_older_file_second(spark, sf001, job, table, time):
    source = spark.read.parquet(f"{sf001}/{table}.parquet")
    rows = spark.createDataFrame(source.orderBy(F.xxhash64(time)).limit(600).collect(), source.schema)
    middle = rows.select(F.percentile_approx(F.col(time).cast("double"), 0.5)).first()[0]
    newer = F.col(time).cast("double") > middle
    root = tempfile.mkdtemp(prefix="late-files-")
    once, twice, output = (os.path.join(root, x) for x in ("once", "twice", "output"))
    rows.coalesce(1).write.parquet(f"{once}/{table}.parquet")
    rows.where(newer).coalesce(1).write.parquet(f"{twice}/{table}.parquet")
    job(spark, twice, output=output).count()
    rows.where(~newer).coalesce(1).write.mode("append").parquet(f"{twice}/{table}.parquet")
    result = job(spark, twice, output=output)
    expected = job(spark, once)
    assert expected.count() > 0
    assert sorted(map(repr, result.collect())) == sorted(map(repr, expected.collect()))


def test_word_with_line_separators(spark, table_dir):
    from tidepool.plans.text import word_count
    folder = table_dir(documents=spark.createDataFrame([(1, "a\u0085b a b a\u0085b")], "doc_id long, text string"))
    counts = {r["word"]: r["count"] for r in word_count(spark, folder).collect()}
    assert counts.get("a\u0085b", 0) + counts.get("a", 0) >= 2 and sum(counts.values()) >= 3
    assert "" not in counts
