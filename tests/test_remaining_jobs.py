"""Jobs without equivalent SQL: brute-force checks on small or sf0.01 inputs, and properties."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
from pyspark.sql import functions as F

from tidepool.plans import  sorting
from tidepool.sources.tables import read_table
from tidepool.streaming import clicks, trades, words
from tidepool.streaming.trades import welch


def test_table_checksum_matches_crc32(spark, sf001):
    got = sorting.table_checksum(spark, sf001).first()
    rows = read_table(spark, sf001, "sort_records").collect()
    assert got["records"] == len(rows)
    assert int(got["checksum"]) == sum(zlib.crc32(bytes(r["rec_key"]) + bytes(r["rec_value"])) for r in rows)


def _is_subsequence(pattern, seq):
    it = iter(seq)
    return all(any(x == y for y in it) for x in pattern)


def test_click_sequence_patterns_brute_force(spark, table_dir):
    t0 = 1_772_409_600_000
    seqs = {"a": ["/h", "/p", "/c"], "b": ["/h", "/c"], "c": ["/p", "/h", "/c"], "d": ["/x"]}
    rows = [(ip, t0 + i * 1000, u, "-", "", None) for ip, us in seqs.items() for i, u in enumerate(us)]
    d = table_dir(click_log=spark.createDataFrame(rows, "ip string, ts_ms long, url string, referrer string, useragent string, session_id int"))
    got = {tuple(r["pattern"]): r["freq"] for r in clicks.click_sequence_patterns(spark, d, min_support=0.5).collect()}
    items = sorted({u for us in seqs.values() for u in us})
    want = {}
    for n in range(1, 4):
        for pat in itertools.product(items, repeat=n):
            f = sum(_is_subsequence(pat, s) for s in seqs.values())
            if f >= 0.5 * len(seqs):
                want[pat] = f
    assert got == want


def test_ab_test_matches_direct_welch(spark, sf001):
    got = trades.streaming_ab_test(spark, sf001).orderBy("batch_id").first()
    t = read_table(spark, sf001, "trades").dropDuplicates().where(F.upper("trade_type").isin("ASK", "BID")).toPandas()
    a = t[t.trade_type.str.upper() == "ASK"].price.to_numpy()
    b = t[t.trade_type.str.upper() == "BID"].price.to_numpy()
    tt, dof, p = welch(len(a), a.mean(), a.var(ddof=1), len(b), b.mean(), b.var(ddof=1))
    assert got["n_a"] == len(a) and got["n_b"] == len(b)
    assert abs(got["t"] - tt) < 1e-6 and abs(got["p_value"] - p) < 1e-9


def test_batch_word_counts_agree_between_api_and_sql(spark, sf001):
    got = words.batch_word_counts(spark, sf001).toPandas()
    assert (got["api_count"] == got["sql_count"]).all()
    total = words.running_word_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert got["api_count"].sum() == total
    for _, g in got.groupby("batch_id"):
        assert (g["batch_mean"] == int(g["api_count"].mean())).all()
