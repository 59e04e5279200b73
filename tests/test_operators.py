"""Generic operators on the small classic examples: joins, unions, sorts, scalars, sources and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from tidepool.functions import scalar as S
from tidepool.operators import extensions as X
from tidepool.operators import relational as R
from tidepool.sources import files, generate, sinks


def _things_sales(spark):
    things = spark.createDataFrame([(2, "Tie"), (4, "Coat"), (3, "Hat"), (1, "Scarf")], "id int, name string")
    sales = spark.createDataFrame([("Joe", 2), ("Hank", 4), ("Ali", 0), ("Eve", 3), ("Hank", 2)], "name string, id int")
    return things, sales.withColumnRenamed("name", "buyer")


def test_join_family_counts(spark):
    things, sales = _things_sales(spark)
    counts = {how: R.join(sales, things, "id", how).count() for how in ["inner", "left", "right", "full", "left_semi"]}
    assert counts == {"inner": 4, "left": 5, "right": 5, "full": 6, "left_semi": 4}
    assert R.join(things, sales, "id", "left_semi").count() == 3
    cg = {r["id"]: (len(r["left"]), len(r["right"])) for r in R.cogroup(things, sales, "id").collect()}
    assert len(cg) == 5 and cg[2] == (1, 2) and cg[0] == (0, 1) and cg[1] == (1, 0)
    assert R.cogroup(things, sales, "id", (True, True)).count() == 3


def test_lookup_fallback_and_override(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    dim = spark.createDataFrame([(1, "one"), (2, "  ")], "k int, name string")
    got = {r["k"]: r["label"] for r in R.lookup_with_fallback(facts, dim, "k", "name").collect()}
    assert got == {1: "one", 2: "2", 3: "3"}
    a = spark.createDataFrame([(1, "a1"), (2, "a2"), (2, "a2b")], "k int, v string")
    b = spark.createDataFrame([(2, "b2"), (3, "b3")], "k int, v string")
    assert sorted(map(tuple, R.override_join([a, b], "k").collect())) == [(1, "a1"), (2, "b2"), (3, "b3")]


def test_set_operations(spark):
    x = spark.createDataFrame([(2, 3), (1, 2), (2, 4)], "a int, b int")
    y = spark.createDataFrame([("z", "x", 8), ("w", "y", 1)], "p string, q string, r int")
    assert R.union_ragged(x, y).count() == 5
    left = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "v int")
    right = spark.createDataFrame([(1,), (None,)], "v int")
    assert sorted((r["v"] for r in R.subtract(left, right).collect())) == [2, 3]


def test_sorts(spark):
    x = spark.createDataFrame([(2, 3), (1, 2), (2, 4)], "a int, b int")
    assert [tuple(r) for r in R.sort_by_schema(x, {"a": "asc", "b": "desc"}).collect()] == [(1, 2), (2, 4), (2, 3)]
    lines = spark.createDataFrame([("a 10",), ("b 9",), ("c 100",)], "value string")
    assert [r["value"] for r in R.sort_by_key_fields(lines, "-k2nr").collect()] == ["c 100", "a 10", "b 9"]
    assert [r["a"] for r in R.top_k(x, "b", 2).collect()] == [2, 2]


def test_grouping_helpers(spark):
    pairs = spark.createDataFrame([("a", 3), ("a", 1), ("b", 7), ("a", 5)], "key string, value int")
    assert {r["key"]: r["sum"] for r in R.sum_by(pairs, "key", "value").collect()} == {"a": 9, "b": 7}
    sets = {r["key"]: sorted(r["values"]) for r in R.collect_by(pairs, "key", "value", distinct=True).collect()}
    assert sets == {"a": [1, 3, 5], "b": [7]}
    best = {r["key"]: r["value"] for r in R.argmax_by_group(pairs, "key", "value").collect()}
    assert best == {"a": 5, "b": 7}
    assert R.argmax_global(pairs, "value").first()["key"] == "b"
    assert {r["key"]: r["joined"] for r in R.concat_by(pairs, "key", "value", "-").collect()}["a"] == "1-3-5"


def test_complex_values_and_scalars(spark):
    df = spark.createDataFrame([([1, 2], {"b": 2, "a": 1}, ("a", 1, 1.0))],
                               "c1 array<int>, c2 map<string,int>, c3 struct<a:string,b:int,c:double>")
    r = df.select(F.col("c1")[0].alias("x"), F.col("c2")["b"].alias("y"), F.col("c3.c").alias("z")).first()
    assert (r["x"], r["y"], r["z"]) == (1, 2, 1.0)
    u = spark.range(1).select(S.union_value(F.lit(1), F.lit("s"), F.lit(63)).alias("u"))
    assert u.select(S.union_get(F.col("u"), 2)).first()[0] == "63"
    t = spark.createDataFrame([("abéc", " x ")], "s string, p string").select(
        S.byte_length(F.col("s")).alias("bytes"), F.length("s").alias("chars"), S.strip(F.col("p")).alias("stripped"),
        S.strip(F.lit("--ab-"), "-").alias("dashes"), S.byte_position(F.col("s"), "c").alias("pos"),
        S.lenient_cast(F.lit("x1"), "int").alias("bad")).first()
    assert (t["bytes"], t["chars"], t["stripped"], t["dashes"], t["pos"], t["bad"]) == (5, 4, "x", "ab", 4, None)
    ts = spark.createDataFrame([(dt.datetime(1960, 1, 2, 3, 4),)], "ts timestamp")
    k = ts.select(S.time_series_key(F.lit("st1"), F.col("ts")).alias("k")).first()["k"]
    ent, back = ts.select(*S.time_series_key_parts(F.lit(k))).first()
    assert ent == "st1" and back == dt.datetime(1960, 1, 2, 3, 4) and len(k) == 31


def test_sources_and_sinks_round_trip(spark, tmp_path):
    p = str(tmp_path / "fruit.txt")
    with open(p, "w") as f:
        f.write("cherry\napple\nbanana\n")
    got = [(r["offset"], r["value"]) for r in files.read_lines(spark, p, offsets=True).orderBy("offset").collect()]
    assert got == [(0, "cherry"), (7, "apple"), (13, "banana")]
    kv = str(tmp_path / "kv.txt")
    with open(kv, "w") as f:
        f.write("k1\tv1\tmore\nk2\n")
    assert sorted(map(tuple, files.read_key_value(spark, kv).collect())) == [("k1", "v1\tmore"), ("k2", "")]
    orders = spark.createDataFrame([(1, "a", 2.5), (2, "b", None)], "id int, name string, amount double")
    out = str(tmp_path / "csv")
    sinks.write_delimited(orders, out, sep="|", mode="overwrite")
    back = files.read_delimited(spark, out, "id int, name string, amount double", sep="|")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, orders.collect()), key=repr)
    partial = files.read_delimited(spark, out, "id int, name int", sep="|")
    assert sorted((r["id"], r["name"]) for r in partial.collect()) == [(1, None), (2, None)]
    seq = str(tmp_path / "seq")
    sinks.write_sequence_file(orders, "id", "name", seq)
    assert sorted(map(tuple, files.read_sequence_file(spark, seq).collect())) == [("1", "a"), ("2", "b")]
    lookup = str(tmp_path / "lookup")
    sinks.write_sorted_lookup(spark.range(0, 1000).withColumn("v", F.col("id") * 2), "id", lookup)
    assert [r["v"] for r in sinks.lookup_by_key(spark, lookup, "id", 500).collect()] == [1000]


def test_generated_records_are_reproducible(spark):
    a = generate.generate_sort_records(spark, 50, seed=3).collect()
    b = generate.generate_sort_records(spark, 50, seed=3).collect()
    assert a == b and all(len(r["rec_key"]) == 10 and len(r["rec_value"]) == 90 for r in a)


def test_user_functions(spark):
    sq = X.scalar_udf(spark, "Times_Two", lambda s: s * 2, "long")
    assert spark.sql("SELECT times_two(21) AS v").first()["v"] == 42
    assert spark.range(1).select(X.invoke_static("java.lang.Math", "abs", F.lit(-3))).first()[0] == "3"
    orders = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 5.0), ("b", 2.0)], "k string, v double")
    got = {r["k"]: r["result"] for r in X.aggregate_udf(orders, "k", "v", X.MAX_AGGREGATE).collect()}
    assert got == {"a": 5.0, "b": 2.0}
    mean = {r["k"]: r["result"] for r in X.aggregate_udf(orders, "k", "v", X.MEAN_AGGREGATE).collect()}
    assert mean == {"a": 3.0, "b": 2.0}
    words = X.table_udf(spark.createDataFrame([(1, "x y"), (2, "")], "id int, s string"),
                        lambda i, s: [(w,) for w in s.split()], "word string", ["id", "s"])
    assert sorted((r["id"], r["word"]) for r in words.collect()) == [(1, "x"), (1, "y")]
    runs = X.grouped_reduce(orders.fillna(0.0), "k", ["v"],
                            lambda pdf: pd.DataFrame({"k": [pdf["k"][0]], "first": [pdf["v"][0]]}), "k string, first double")
    assert {r["k"]: r["first"] for r in runs.collect()} == {"a": 0.0, "b": 2.0}
    piped = X.script_transform(spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string"), "cat", "k string, v string")
    assert sorted(map(tuple, piped.collect())) == [("a", "1"), ("b", "2")]


def test_random_records_have_bounded_lengths(spark):
    rows = generate.generate_random_records(spark, 40, seed=2).collect()
    assert all(10 <= len(r["key"]) <= 999 and 0 <= len(r["value"]) <= 19_999 for r in rows)
    assert rows == generate.generate_random_records(spark, 40, seed=2).collect()
