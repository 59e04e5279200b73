"""Feature transformers, model wrappers and metrics on small inputs with known answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tidepool.operators import features as FE
from tidepool.operators import metrics as ME
from tidepool.operators import models as MO


def test_feature_transformers(spark):
    df = spark.createDataFrame([(0, [1.0, -2.0, 3.0], "b"), (1, [4.0, 0.0, -6.0], "a"), (2, [0.0, 2.0, 0.0], "b")],
                               "id int, x array<double>, cat string")
    mm = {r["id"]: r["scaled"] for r in FE.min_max_scale(df, "x").collect()}
    assert mm[0] == [0.25, 0.0, 1.0] and mm[1] == [1.0, 0.5, 0.0]
    ma = {r["id"]: r["scaled"] for r in FE.max_abs_scale(df, "x").collect()}
    assert ma[1] == [1.0, 0.0, -1.0]
    l1 = {r["id"]: r["normalized"] for r in FE.normalize(df, "x", 1.0).collect()}
    assert abs(sum(abs(v) for v in l1[0]) - 1.0) < 1e-12
    idx = {r["cat"]: r["index"] for r in FE.index_strings(df, "cat").collect()}
    assert idx == {"b": 0.0, "a": 1.0}
    oh = {r["cat"]: r["one_hot"] for r in FE.one_hot(FE.index_strings(df, "cat"), "index").collect()}
    assert oh["b"] == [1.0, 0.0] and oh["a"] == [0.0, 1.0]
    b = {r["id"]: r["bucket"] for r in FE.bucketize(df.select("id", F.col("x")[0].alias("v")), "v", [-10, 1, 10]).collect()}
    assert b == {0: 1.0, 1: 1.0, 2: 0.0}
    poly = FE.polynomial_expand(df, "x", 2).first()["poly"]
    assert len(poly) == 9
    d = FE.dct(df, "x").first()["dct"]
    assert abs(d[0] - (1 - 2 + 3) / math.sqrt(3)) < 1e-9
    ep = FE.elementwise_product(df, "x", [1, 0, 2]).first()["scaled"]
    assert ep == [1.0, -0.0, 6.0]
    st = {r["id"]: r["scaled"] for r in FE.standard_scale(df, "x").collect()}
    assert abs(st[1][0] - 4.0 / np.std([1.0, 4.0, 0.0], ddof=1)) < 1e-9
    toks = FE.tokenize(spark.createDataFrame([("The quick  Fox",)], "t string"), "t").first()["tokens"]
    assert toks == ["the", "quick", "fox"]
    grams = FE.ngrams(spark.createDataFrame([(["a", "b", "c"],)], "w array<string>"), "w").first()["ngrams"]
    assert grams == ["a b", "b c"]
    sql = FE.sql_transform(df, "SELECT id, id * 2 AS twice FROM __THIS__").orderBy("id").collect()
    assert [r["twice"] for r in sql] == [0, 2, 4]


def test_models_fit_planted_signals(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    y = 2 * x[:, 0] - x[:, 1] + 0.5
    reg = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)], "features array<double>, label double")
    model, scored = MO.linear_regression(reg)
    assert np.allclose(model.coefficients.toArray(), [2, -1, 0], atol=1e-6) and abs(model.intercept - 0.5) < 1e-6
    m = ME.regression_metrics(scored)
    assert m["rmse"] < 1e-6 and m["r2"] > 0.999999
    cls = spark.createDataFrame([(list(map(float, r)), float(r[0] > 0)) for r in x], "features array<double>, label double")
    _, tree = MO.tree_classifier(cls, depth=3)
    acc = tree.where(F.col("prediction") == F.col("label")).count() / 300
    assert acc > 0.95
    _, km = MO.kmeans(spark.createDataFrame([([0.0, 0.0],), ([0.1, 0.0],), ([10.0, 10.0],), ([10.1, 10.0],)], "features array<double>"), 2)
    p = [r["prediction"] for r in km.collect()]
    assert p[0] == p[1] and p[2] == p[3] and p[0] != p[2]


def test_binary_and_multiclass_metrics(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.7, 0), (0.3, 1), (0.1, 0)], "score double, label int")
    m = {r["threshold"]: (r["precision"], r["recall"]) for r in ME.binary_metrics(df).collect()}
    assert m[0.8] == (1.0, 2 / 3) and m[0.1] == (0.6, 1.0)
    assert abs(ME.area_under_roc(df) - 5 / 6) < 1e-9
    assert ME.best_threshold(df) in (0.8, 0.3)
    mc = ME.multiclass_metrics(spark.createDataFrame([(0, 0), (1, 1), (1, 0), (2, 2)], "prediction int, label int"))
    assert mc["accuracy"] == 0.75 and mc["per_class"][1]["precision"] == 0.5
    ml = ME.multilabel_metrics(spark.createDataFrame([([1, 2], [1]), ([3], [3])], "predictions array<int>, labels array<int>"))
    assert ml["subset_accuracy"] == 0.5 and abs(ml["micro_precision"] - 2 / 3) < 1e-12


def test_chi_square_fit_uniform(spark):
    df = spark.createDataFrame([("a",)] * 10 + [("b",)] * 10 + [("c",)] * 10, "c string")
    stat, dof, p = ME.chi_square_fit(df, "c")
    assert stat == 0.0 and dof == 2 and abs(p - 1.0) < 1e-12
