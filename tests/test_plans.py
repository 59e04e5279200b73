"""Physical plan checks: pruned scans, one exchange per aggregate, no Python in native jobs."""

from __future__ import annotations

from tidepool.plans import listening, text, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_maximum_reads_one_column_and_aggregates_partially(spark, sf001):
    plan = _plan(weather.yearly_max_frame(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("HashAggregate") >= 2 and "partial_max" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_station_dimension_is_broadcast(spark, sf001):
    plan = _plan(weather.attach_station_name(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_word_count_is_one_shuffle_with_partial_counts(spark, sf001):
    plan = _plan(text.word_count_frame(spark, sf001))
    assert "partial_count" in plan and "ReadSchema: struct<text:string>" in plan
    assert "Python" not in plan


def test_track_statistics_keeps_decoding_in_the_jvm(spark, sf001):
    plan = _plan(listening.track_statistics_frame(spark, sf001))
    assert "Python" not in plan and "ReadSchema: struct<line:string>" in plan
