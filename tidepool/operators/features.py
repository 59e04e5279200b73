"""Feature engineering on DataFrame columns with ``pyspark.ml`` transformers.

Arrays are accepted and returned at the API; ML vectors are used only inside the transformers.
"""

from __future__ import annotations

from pyspark.ml import feature as M
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType


def _vec(df: DataFrame, col: str, out: str = "_v") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col).cast("array<double>")))


def _back(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, vector_to_array(col)).drop(col)


def tokenize(df: DataFrame, col: str, out: str = "tokens", pattern: str = r"\s+") -> DataFrame:
    return M.RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, toLowercase=True).transform(df)


def remove_stop_words(df: DataFrame, col: str, out: str = "filtered") -> DataFrame:
    return M.StopWordsRemover(inputCol=col, outputCol=out).transform(df)


def ngrams(df: DataFrame, col: str, n: int = 2, out: str = "ngrams") -> DataFrame:
    return M.NGram(n=n, inputCol=col, outputCol=out).transform(df)


def count_vectorize(df: DataFrame, col: str, vocab: list[str] | None = None, min_df: float = 2, out: str = "counts") -> DataFrame:
    model = (M.CountVectorizerModel.from_vocabulary(vocab, inputCol=col, outputCol="_v") if vocab
             else M.CountVectorizer(inputCol=col, outputCol="_v", minDF=min_df).fit(df))
    return _back(model.transform(df), "_v", out)


def tf_idf(df: DataFrame, col: str, features: int = 20, out: str = "tfidf") -> DataFrame:
    tf = M.HashingTF(inputCol=col, outputCol="_tf", numFeatures=features).transform(df)
    return _back(M.IDF(inputCol="_tf", outputCol="_v").fit(tf).transform(tf).drop("_tf"), "_v", out)


def word2vec(df: DataFrame, col: str, size: int = 3, seed: int = 1, out: str = "vector") -> DataFrame:
    model = M.Word2Vec(vectorSize=size, minCount=0, inputCol=col, outputCol="_v", seed=seed).fit(df)
    return _back(model.transform(df), "_v", out)


def binarize(df: DataFrame, col: str, threshold: float = 0.5, out: str = "binary") -> DataFrame:
    return df.withColumn(out, F.when(F.col(col) > threshold, 1.0).otherwise(0.0))


def bucketize(df: DataFrame, col: str, splits: list[float], out: str = "bucket") -> DataFrame:
    return M.Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)


def quantile_discretize(df: DataFrame, col: str, buckets: int = 3, out: str = "bucket") -> DataFrame:
    return M.QuantileDiscretizer(numBuckets=buckets, inputCol=col, outputCol=out, relativeError=0.001).fit(df).transform(df)


def impute(df: DataFrame, cols: list[str], strategy: str = "mean") -> DataFrame:
    outs = [f"{c}_imputed" for c in cols]
    cast = df.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in cols])
    m = M.Imputer(inputCols=[f"_{c}" for c in cols], outputCols=outs, strategy=strategy).fit(cast)
    return m.transform(cast).drop(*[f"_{c}" for c in cols])


def index_strings(df: DataFrame, col: str, out: str = "index") -> DataFrame:
    """Category -> index by descending frequency (ties alphabetically)."""
    return M.StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="keep").fit(df).transform(df)


def index_to_string(df: DataFrame, col: str, labels: list[str], out: str = "category") -> DataFrame:
    return M.IndexToString(inputCol=col, outputCol=out, labels=labels).transform(df)


def one_hot(df: DataFrame, col: str, out: str = "one_hot") -> DataFrame:
    """Indicator array with the last level dropped."""
    model = M.OneHotEncoder(inputCols=[col], outputCols=["_v"], dropLast=True).fit(df)
    return _back(model.transform(df), "_v", out)


def index_vector(df: DataFrame, col: str, max_categories: int = 10, out: str = "indexed") -> DataFrame:
    v = _vec(df, col)
    m = M.VectorIndexer(inputCol="_v", outputCol="_o", maxCategories=max_categories).fit(v)
    return _back(m.transform(v).drop("_v"), "_o", out)


def assemble_vector(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def slice_vector(df: DataFrame, col: str, indices: list[int], out: str = "sliced") -> DataFrame:
    return df.withColumn(out, F.array(*[F.get(F.col(col), i).cast("double") for i in indices]))


def interact(df: DataFrame, cols: list[str], out: str = "interaction") -> DataFrame:
    v = df
    names = []
    for c in cols:
        if isinstance(df.schema[c].dataType, ArrayType):
            v = _vec(v, c, f"_i_{c}")
            names.append(f"_i_{c}")
        else:
            names.append(c)
    r = M.Interaction(inputCols=names, outputCol="_o").transform(v)
    return _back(r.drop(*[n for n in names if n.startswith("_i_")]), "_o", out)


def polynomial_expand(df: DataFrame, col: str, degree: int = 3, out: str = "poly") -> DataFrame:
    v = _vec(df, col)
    return _back(M.PolynomialExpansion(degree=degree, inputCol="_v", outputCol="_o").transform(v).drop("_v"), "_o", out)


def elementwise_product(df: DataFrame, col: str, weights: list[float], out: str = "scaled") -> DataFrame:
    w = F.array(*[F.lit(float(x)) for x in weights])
    return df.withColumn(out, F.zip_with(F.col(col).cast("array<double>"), w, lambda a, b: a * b))


def normalize(df: DataFrame, col: str, p: float = 1.0, out: str = "normalized") -> DataFrame:
    v = _vec(df, col)
    return _back(M.Normalizer(p=p, inputCol="_v", outputCol="_o").transform(v).drop("_v"), "_o", out)


def _scale(df, col, est, out):
    v = _vec(df, col)
    return _back(est.fit(v).transform(v).drop("_v"), "_o", out)


def standard_scale(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    return _scale(df, col, M.StandardScaler(inputCol="_v", outputCol="_o", withMean=False, withStd=True), out)


def min_max_scale(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    return _scale(df, col, M.MinMaxScaler(inputCol="_v", outputCol="_o"), out)


def max_abs_scale(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    return _scale(df, col, M.MaxAbsScaler(inputCol="_v", outputCol="_o"), out)


def dct(df: DataFrame, col: str, inverse: bool = False, out: str = "dct") -> DataFrame:
    v = _vec(df, col)
    return _back(M.DCT(inverse=inverse, inputCol="_v", outputCol="_o").transform(v).drop("_v"), "_o", out)


def pca(df: DataFrame, col: str, k: int, out: str = "pca") -> DataFrame:
    return _scale(df, col, M.PCA(k=k, inputCol="_v", outputCol="_o"), out)


def chi_square_terms(df: DataFrame, terms: str, target: Column, k: int) -> DataFrame:
    """The ``k`` terms whose presence in a row depends most on whether ``target`` is true.

    ``terms`` is an array column.  Each term has a 2 x 2 table of rows by presence and target; the statistic is Pearson's
    chi-square without correction, to 6 decimals.  Returns rank, term, rows_with, true_with and statistic, ties by term.  Terms
    that every row has, or a target that never changes, tell nothing and give no row.  All tables are computed
    by one aggregate, however many different terms there are.
    """
    rows = df.select(F.coalesce(target, F.lit(False)).alias("_true"), F.array_distinct(terms).alias("_terms"))
    n, true = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("_true").cast("long")), F.lit(0))).first()
    per_term = rows.select("_true", F.explode("_terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("rows_with"), F.sum(F.col("_true").cast("long")).alias("true_with"))
    has, both = F.col("rows_with").cast("double"), F.col("true_with").cast("double")
    difference = both * (n - true - (has - both)) - (has - both) * (true - both)
    statistic = F.round(n * difference * difference / (has * (n - has) * float(true) * (n - true)), 6)
    telling = per_term.where((F.col("rows_with") < n) & F.lit(0 < true < n)).withColumn("statistic", statistic)
    best = telling.orderBy(F.col("statistic").desc(), "term").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.col("statistic").desc(), "term")).alias("rank"), "term", "rows_with", "true_with", "statistic")


def formula_features(df: DataFrame, formula: str, features: str = "features", label: str = "label") -> DataFrame:
    """Features and label from an R-style formula such as ``y ~ a + b``."""
    m = M.RFormula(formula=formula, featuresCol="_v", labelCol=label).fit(df)
    return _back(m.transform(df), "_v", features)


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """SQL as a pipeline stage; ``__THIS__`` names the input."""
    return M.SQLTransformer(statement=statement).transform(df)


def euclidean_neighbors(a: DataFrame, b: DataFrame, col: str, key: str, threshold: float = 1.5,
                        bucket_length: float = 2.0, tables: int = 6, seed: int = 1) -> DataFrame:
    """Approximate Euclidean-distance join on vectors (exact distances reported)."""
    av, bv = _vec(a, col), _vec(b, col)
    model = M.BucketedRandomProjectionLSH(inputCol="_v", outputCol="_h", bucketLength=bucket_length,
                                          numHashTables=tables, seed=seed).fit(av)
    j = model.approxSimilarityJoin(av, bv, threshold, distCol="distance")
    return j.select(F.col(f"datasetA.{key}").alias(f"{key}_a"), F.col(f"datasetB.{key}").alias(f"{key}_b"), "distance")
