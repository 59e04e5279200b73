"""Word statistics, listening statistics and log parsing on small hand-built inputs."""

from __future__ import annotations

import re

from tidepool.plans import listening, text, weblogs


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0 if t is None else len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_word_counts_split_on_ascii_whitespace_only(spark, table_dir):
    d = table_dir(documents=_docs(spark, ["b c\ta\n e\r\fb", None, "  ", "x y b"]))
    got = {r["word"]: r["count"] for r in text.word_count(spark, d).collect()}
    assert got == {"a": 1, "b": 3, "c": 1, "e": 1, "x y": 1}
    assert sorted((r["occurrences"], r["words"]) for r in text.count_of_counts(spark, d).collect()) == [(1, 4), (3, 1)]


def test_length_statistics_use_code_points_and_lower_median(spark, table_dir):
    d = table_dir(documents=_docs(spark, ["ab abcd ééé a"]))
    mean = text.word_mean(spark, d).first()
    assert mean["words"] == 4 and abs(mean["mean_length"] - 2.5) < 1e-12
    assert text.word_median(spark, d).first()["median_length"] == 2
    sd = text.word_stddev(spark, d).first()["stddev_length"]
    assert abs(sd - (((1.5 ** 2) * 2 + 0.25 * 2) / 4) ** 0.5) < 1e-12
    summary = text.word_frequency_summary(spark, d).first()
    assert summary["distinct_words"] == 4 and summary["median_count"] == 1


def test_empty_corpus_gives_null_statistics(spark, table_dir):
    d = table_dir(documents=_docs(spark, [None, " "]))
    assert text.word_mean(spark, d).first()["mean_length"] is None
    assert text.word_median(spark, d).first()["median_length"] is None


def test_grep_ranks_by_count_then_text(spark, table_dir):
    d = table_dir(documents=_docs(spark, ["Bob met Al. Al met Bob", "Cy"]))
    got = [(r["match"], r["count"], r["rank"]) for r in text.grep_count(spark, d).orderBy("rank").collect()]
    assert got == [("Al", 2, 1), ("Bob", 2, 2), ("Cy", 1, 3)]


def test_track_statistics_with_rejected_lines(spark, table_dir):
    lines = ["1 10 1 0 0", "1 10 1 0 0", "2  10 0 1 1\r", "3 11 0 0 1", "4 12 1 0", "x 10 1 0 0", "5 10 -1 0 0", ""]
    d = table_dir(listen_lines=spark.createDataFrame([(l,) for l in lines], "line string"))
    got = {r["track_id"]: tuple(r)[1:] for r in listening.track_statistics(spark, d).collect()}
    assert got == {10: (2, 3, 2, 1, 1), 11: (0, 0, 0, 0, 1)}
    top = [(r["rank"], r["track_id"], r["plays"]) for r in listening.top_k_tracks(spark, d, k=5).collect()]
    assert top == [(1, 10, 3), (2, 11, 0)]


def test_access_log_keys_and_parsing(spark, table_dir):
    # Made-up log lines for the test.
    lines = [
        '10.0.0.1 - alice [02/Mar/2026:10:00:00 +0100] "GET /a HTTP/1.1" 200 100 "-" "ua"',
        '10.0.0.1 - alice [02/Mar/2026:10:00:01 +0100] "GET /a HTTP/1.1" 200 - "-" "ua"',
        '10.0.0.2 - - [02/Mar/2026:10:00:02 +0000] "GET /b HTTP/1.1" 404 7 "http://r/" "ua"',
        'garbage line',
    ]
    d = table_dir(access_lines=spark.createDataFrame([(l,) for l in lines], "line string"))
    stats = {(r["ip"], r["user"], r["request"]): (r["requests"], r["bytes"]) for r in weblogs.access_log_stats(spark, d).collect()}
    assert stats == {("10.0.0.1", "alice", "GET /a HTTP/1.1"): (2, 100), (None, None, None): (2, 7)}
    parsed = sorted(weblogs.parse_access_log(spark, d).collect(), key=lambda r: r["requested_at"])
    assert len(parsed) == 3
    assert parsed[0]["requested_at"].hour == 9 and parsed[0]["method"] == "GET" and parsed[1]["bytes"] is None
    assert parsed[2]["user"] is None and parsed[2]["referrer"] == "http://r/"


def test_term_weights_exchange_texts_not_words(spark, table_dir):
    d = table_dir(documents=spark.createDataFrame([(1, "a b a"), (2, "b A c"), (3, None)], "doc_id long, text string"))
    got = text.document_term_weights(spark, d)
    assert {(r.doc_id, r.term, r.tf, r.df) for r in got.collect()} == {(1, "a", 2, 2), (1, "b", 1, 2), (2, "b", 1, 2), (2, "a", 1, 2)}
    plan = got._jdf.queryExecution().sparkPlan().toString() + got._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, term#", plan)
