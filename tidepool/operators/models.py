"""Model fitting on array features with ``pyspark.ml`` (distributed training in the JVM).

Each function takes a DataFrame with an array ``features`` column and a ``label`` column and
returns (fitted model, scored DataFrame with ``prediction`` and, for classifiers, ``probability``).
"""

from __future__ import annotations

from pyspark.ml import classification as C, clustering as K, regression as R
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F


def _prep(df: DataFrame, features: str = "features", label: str | None = "label") -> DataFrame:
    out = df.withColumn("_features", array_to_vector(F.col(features).cast("array<double>")))
    if label:
        out = out.withColumn("_label", F.col(label).cast("double"))
    return out


def _fit(est, df: DataFrame, features: str = "features", label: str | None = "label", prob: bool = False):
    data = _prep(df, features, label)
    est = est.setFeaturesCol("_features")
    if label:
        est = est.setLabelCol("_label")
    model = est.fit(data)
    scored = model.transform(data)
    if prob and "probability" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("probability"))
    drop = [c for c in ("_features", "_label", "rawPrediction") if c in scored.columns]
    return model, scored.drop(*drop)


def logistic_regression(df, family="auto", reg=0.0, l1_ratio=0.0, **kw):
    return _fit(C.LogisticRegression(family=family, regParam=reg, elasticNetParam=l1_ratio, **kw), df, prob=True)


def linear_svm(df, reg=0.1, **kw):
    return _fit(C.LinearSVC(regParam=reg, **kw), df)


def naive_bayes(df, smoothing=1.0, **kw):
    return _fit(C.NaiveBayes(smoothing=smoothing, modelType="multinomial", **kw), df, prob=True)


def tree_classifier(df, depth=5, **kw):
    return _fit(C.DecisionTreeClassifier(maxDepth=depth, impurity="gini", **kw), df, prob=True)


def tree_regressor(df, depth=5, **kw):
    return _fit(R.DecisionTreeRegressor(maxDepth=depth, **kw), df)


def forest_classifier(df, trees=20, seed=1, **kw):
    return _fit(C.RandomForestClassifier(numTrees=trees, seed=seed, **kw), df, prob=True)


def forest_regressor(df, trees=20, seed=1, **kw):
    return _fit(R.RandomForestRegressor(numTrees=trees, seed=seed, **kw), df)


def boosted_classifier(df, iterations=10, seed=1, **kw):
    return _fit(C.GBTClassifier(maxIter=iterations, seed=seed, **kw), df, prob=True)


def boosted_regressor(df, iterations=10, seed=1, **kw):
    return _fit(R.GBTRegressor(maxIter=iterations, seed=seed, **kw), df)


def perceptron_classifier(df, layers, seed=1, **kw):
    return _fit(C.MultilayerPerceptronClassifier(layers=layers, seed=seed, **kw), df, prob=True)


def one_vs_rest(df, base=None, **kw):
    return _fit(C.OneVsRest(classifier=base or C.LogisticRegression(maxIter=50), **kw), df)


def linear_regression(df, reg=0.0, l1_ratio=0.0, **kw):
    """Coefficients plus the training summary (residuals, RMSE, R^2)."""
    return _fit(R.LinearRegression(regParam=reg, elasticNetParam=l1_ratio, **kw), df)


def generalized_linear(df, family="gaussian", link="identity", **kw):
    """GLM fit; ``model.summary`` holds standard errors, t and p values, deviance and AIC."""
    return _fit(R.GeneralizedLinearRegression(family=family, link=link, **kw), df)


def isotonic_regression(df, increasing=True, **kw):
    return _fit(R.IsotonicRegression(isotonic=increasing, **kw), df)


def kmeans(df, k, seed=1, **kw):
    return _fit(K.KMeans(k=k, seed=seed, **kw), df, label=None)


def bisecting_kmeans(df, k, seed=1, **kw):
    return _fit(K.BisectingKMeans(k=k, seed=seed, **kw), df, label=None)


def gaussian_mixture(df, k, seed=1, **kw):
    return _fit(K.GaussianMixture(k=k, seed=seed, **kw), df, label=None, prob=True)


def topic_model(df, k, seed=1, **kw):
    return _fit(K.LDA(k=k, seed=seed, **kw), df, label=None)


def power_iteration_cluster(edges: DataFrame, k: int, src: str = "src", dst: str = "dst", weight: str | None = None,
                            max_iter: int = 20) -> DataFrame:
    """Cluster a similarity graph given as integer (src, dst[, weight]) edges."""
    pic = K.PowerIterationClustering(k=k, maxIter=max_iter, srcCol=src, dstCol=dst, weightCol=weight)
    return pic.assignClusters(edges)


def als_recommend(ratings: DataFrame, rank: int = 10, k: int = 10, reg: float = 0.1, seed: int = 1,
                  user="user", item="item", rating="rating"):
    """Explicit-feedback ALS: (model, top-k items per user, top-k users per item); cold start dropped."""
    from pyspark.ml.recommendation import ALS
    model = ALS(rank=rank, regParam=reg, userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy="drop",
                seed=seed).fit(ratings)
    return model, model.recommendForAllUsers(k), model.recommendForAllItems(k)


def frequent_itemsets(baskets: DataFrame, min_support: float, items: str = "items"):
    from pyspark.ml.fpm import FPGrowth
    model = FPGrowth(itemsCol=items, minSupport=min_support).fit(baskets)
    return model.freqItemsets


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float, items: str = "items"):
    """Rules and, per basket, the items the rules predict."""
    from pyspark.ml.fpm import FPGrowth
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return model.associationRules, model.transform(baskets)


def sequential_patterns(sequences: DataFrame, support: float = 0.5, length: int = 5, col: str = "sequence"):
    from pyspark.ml.fpm import PrefixSpan
    return PrefixSpan(minSupport=support, maxPatternLength=length, sequenceCol=col).findFrequentSequentialPatterns(sequences)


def cross_validate(df: DataFrame, estimator, grid, evaluator, folds: int = 3, seed: int = 1):
    from pyspark.ml.tuning import CrossValidator
    return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds, seed=seed).fit(df)


def holdout_validate(df: DataFrame, estimator, grid, evaluator, ratio: float = 0.8, seed: int = 1):
    from pyspark.ml.tuning import TrainValidationSplit
    return TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=ratio,
                                seed=seed).fit(df)
