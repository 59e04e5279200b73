"""Statistical tests and evaluation metrics computed with Spark aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.functions.special import chi2_sf
from tidepool.operators.ranking import with_running_totals


def chi_square_fit(df: DataFrame, col: str, expected: dict | None = None) -> tuple[float, int, float]:
    """Goodness of fit of a categorical column to expected proportions (uniform by default)."""
    counts = {r[0]: r[1] for r in df.groupBy(col).count().collect()}  # one row per category
    n = sum(counts.values())
    cats = sorted(set(counts) | set(expected or {}), key=repr)
    probs = {c: (expected or {}).get(c, 1 / len(cats)) for c in cats}
    total_p = sum(probs.values())
    stat = sum((counts.get(c, 0) - n * probs[c] / total_p) ** 2 / (n * probs[c] / total_p) for c in cats)
    dof = len(cats) - 1
    return stat, dof, chi2_sf(stat, dof)


def threshold_counts(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row for each distinct score taken as ``threshold``, with these counts.

    ``n`` and ``positive``: rows with this very score, and those labelled 1 among them; ``predicted`` and ``hits``: the same
    for all rows that score at least as high; ``rows`` and ``positives``: the same for the whole table.  Rows without a
    score or label are left out.  Only distinct scores are sorted, over all tasks.
    """
    known = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = known.groupBy(F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col(label) > 0.5).cast("long")).alias("positive"))
    counts = with_running_totals(per_score, [F.col("threshold").desc()], {"predicted": "n", "hits": "positive"})
    rows, positives = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("positive"), F.lit(0))).first()
    return counts.withColumn("rows", F.lit(rows)).withColumn("positives", F.lit(positives))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole).otherwise(0.0)


def precision_recall(counts: DataFrame, betas: tuple[float, ...] = (1.0,)) -> DataFrame:
    """``threshold_counts`` with precision, recall, false_positive_rate and an F-score ``f<beta>`` for each of ``betas``; a share of nothing is 0."""
    rated = counts.select(
        "*", _share(F.col("hits"), F.col("predicted")).alias("precision"), _share(F.col("hits"), F.col("positives")).alias("recall"),
        _share(F.col("predicted") - F.col("hits"), F.col("rows") - F.col("positives")).alias("false_positive_rate"))
    p, r = F.col("precision"), F.col("recall")
    return rated.select("*", *(_share((1 + b * b) * p * r, b * b * p + r).alias(f"f{b:g}") for b in betas))


def curve_areas(counts: DataFrame) -> tuple[float | None, float | None]:
    """Areas under the ROC and the precision-recall curve through the points of ``threshold_counts``.

    Neighbouring points are joined by straight lines; the second curve starts at recall 0 with its first precision.  None
    where a curve isn't defined, as one class is missing.
    """
    hits, predicted = F.col("hits").cast("double"), F.col("predicted").cast("double")
    hits_before, predicted_before = hits - F.col("positive"), predicted - F.col("n")
    negative = F.col("n") - F.col("positive")
    precision = hits / predicted
    precision_before = F.when(predicted_before > 0, hits_before / predicted_before).otherwise(precision)
    row = counts.agg(F.max("rows"), F.max("positives"), F.sum(negative * (hits + hits_before) / 2),
                     F.sum(F.col("positive") * (precision + precision_before) / 2)).first()
    rows, positives = row[0] or 0, row[1] or 0
    return row[2] / positives / (rows - positives) if 0 < positives < rows else None, row[3] / positives if positives else None


def binary_metrics(df: DataFrame, score: str = "score", label: str = "label", beta: float = 1.0) -> DataFrame:
    """Precision, recall and F-beta (``f_measure``) with every distinct score as the threshold."""
    rated = precision_recall(threshold_counts(df, score, label), (beta,))
    return rated.select("threshold", "precision", "recall", F.col(f"`f{beta:g}`").alias("f_measure"))


def area_under_roc(df: DataFrame, score: str = "score", label: str = "label") -> float | None:
    return curve_areas(threshold_counts(df, score, label))[0]


def area_under_pr(df: DataFrame, score: str = "score", label: str = "label") -> float | None:
    return curve_areas(threshold_counts(df, score, label))[1]


def best_threshold(df: DataFrame, score: str = "score", label: str = "label", beta: float = 1.0) -> float | None:
    """The threshold with the highest F-beta (ties: the larger threshold); None if no row has a score."""
    best = binary_metrics(df, score, label, beta).orderBy(F.col("f_measure").desc(), F.col("threshold").desc()).first()
    return best["threshold"] if best else None


def multiclass_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> dict:
    """Confusion counts, accuracy, per-class precision/recall/F1 and their label-weighted means."""
    conf = {(r[0], r[1]): r[2] for r in df.groupBy(label, prediction).count().collect()}  # classes x classes
    classes = sorted({k[0] for k in conf} | {k[1] for k in conf})
    n = sum(conf.values())
    out = {"confusion": conf, "accuracy": sum(v for (a, b), v in conf.items() if a == b) / n if n else None}
    per = {}
    for c in classes:
        tp = conf.get((c, c), 0)
        pred = sum(v for (a, b), v in conf.items() if b == c)
        act = sum(v for (a, b), v in conf.items() if a == c)
        p = tp / pred if pred else 0.0
        r = tp / act if act else 0.0
        per[c] = {"precision": p, "recall": r, "f1": 2 * p * r / (p + r) if p + r else 0.0, "support": act}
    out["per_class"] = per
    for m in ("precision", "recall", "f1"):
        out[f"weighted_{m}"] = sum(v[m] * v["support"] for v in per.values()) / n if n else None
    return out


def multilabel_metrics(df: DataFrame, predictions: str = "predictions", labels: str = "labels") -> dict:
    """Per-row averages, micro precision/recall/F1, Hamming loss and subset accuracy."""
    inter = F.size(F.array_intersect(predictions, labels))
    row = df.select(inter.alias("i"), F.size(predictions).alias("p"), F.size(labels).alias("l"),
                    (F.size(F.array_union(predictions, labels)) - inter).alias("sym"),
                    (F.array_sort(F.array_distinct(predictions)) == F.array_sort(F.array_distinct(labels))).alias("same"))
    distinct_labels = df.select(F.explode(F.array_union(predictions, labels))).distinct().count()
    a = row.agg(F.count(F.lit(1)).alias("n"), F.sum("i").alias("i"), F.sum("p").alias("p"), F.sum("l").alias("l"),
                F.sum("sym").alias("sym"), F.sum(F.col("same").cast("int")).alias("same"),
                F.avg(F.when(F.col("p") > 0, F.col("i") / F.col("p")).otherwise(0.0)).alias("precision"),
                F.avg(F.when(F.col("l") > 0, F.col("i") / F.col("l")).otherwise(0.0)).alias("recall")).first()
    micro_p = a["i"] / a["p"] if a["p"] else 0.0
    micro_r = a["i"] / a["l"] if a["l"] else 0.0
    return {"precision": a["precision"], "recall": a["recall"], "micro_precision": micro_p, "micro_recall": micro_r,
            "micro_f1": 2 * micro_p * micro_r / (micro_p + micro_r) if micro_p + micro_r else 0.0,
            "hamming_loss": a["sym"] / (a["n"] * distinct_labels) if a["n"] and distinct_labels else 0.0,
            "subset_accuracy": a["same"] / a["n"] if a["n"] else None}


def ranking_metrics(df: DataFrame, ranked: str = "prediction", relevant: str = "label", ks=(5, 10)) -> dict:
    from pyspark.ml.evaluation import RankingEvaluator
    d = df.select(F.col(ranked).cast("array<double>").alias("p"), F.col(relevant).cast("array<double>").alias("l"))
    out = {"map": RankingEvaluator(predictionCol="p", labelCol="l", metricName="meanAveragePrecision").evaluate(d)}
    for k in ks:
        for name in ("precisionAtK", "ndcgAtK"):
            out[f"{name}@{k}"] = RankingEvaluator(predictionCol="p", labelCol="l", metricName=name, k=k).evaluate(d)
    return out


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> dict:
    """MSE, RMSE, R^2, MAE and explained variance from one aggregate pass."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    a = df.agg(F.count(F.lit(1)).alias("n"), F.avg((y - p) ** 2).alias("mse"), F.avg(F.abs(y - p)).alias("mae"),
               F.var_pop(y).alias("var_y"), F.var_pop(y - p).alias("var_res")).first()
    mse = a["mse"]
    return {"mse": mse, "rmse": math.sqrt(mse) if mse is not None else None, "mae": a["mae"],
            "r2": 1 - mse / a["var_y"] if a["var_y"] else None,
            "explained_variance": 1 - a["var_res"] / a["var_y"] if a["var_y"] else None}
