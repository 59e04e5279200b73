"""Rating-table jobs: sampling, bucketed storage, imputation and recommendations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.operators.ranking import with_global_position
from tidepool.operators.sampling import bucket_sample, exact_stratified_sample
from tidepool.session import ship_library, work_path
from tidepool.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", RATING_COLUMNS)


def ratings_bucket_sample(spark: SparkSession, data_dir: str, x: int = 1, y: int = 4) -> DataFrame:
    """Bucket ``x`` of ``y`` on user id, all rows of those users."""
    return bucket_sample(ratings(spark, data_dir), x, y, "user_id")


# Fraction of rows kept for each rating value (half stars 0.5 .. 5.0); null ratings keep none.
DEFAULT_FRACTIONS = {v / 2: 0.1 for v in range(1, 11)}


def stratified_rating_sample(spark: SparkSession, data_dir: str, fractions: dict | None = None, seed: int = 7) -> DataFrame:
    """Exactly ceil(f * n) rows of every rating-value stratum (null ratings form a stratum of fraction 0)."""
    fr = fractions if fractions is not None else DEFAULT_FRACTIONS
    df = ratings(spark, data_dir)
    # Ratings are single-precision: 3.7 is stored as 3.7000000477, and so is its key.
    keyed = {float(np.float32(k)): v for k, v in fr.items() if k is not None}
    stratum = F.coalesce(F.col("rating").cast("double"), F.lit(-1.0))
    if None in fr:
        keyed[-1.0] = fr[None]
    return exact_stratified_sample(df, stratum, keyed, seed)


def bucket_ratings_table(spark: SparkSession, data_dir: str, n: int = 8, output: str | None = None) -> DataFrame:
    """Write ratings as a catalog table hash-bucketed on user id, sorted by user id then time.

    A later join or aggregation on user id over two such tables needs no shuffle.
    """
    output = output or work_path(spark, "ratings_bucketed")
    name = f"ratings_bucketed_{uuid.uuid4().hex[:8]}"
    # Rows of a bucket meet in one task first, so each bucket is one file and sorted as a whole.
    (ratings(spark, data_dir).repartition(n, "user_id").write.option("path", output)
     .bucketBy(n, "user_id").sortBy("user_id", "rated_at").saveAsTable(name))
    return spark.table(name).select(*RATING_COLUMNS)


def impute_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratings replaced with the mean of all known ratings (one scalar aggregate)."""
    df = ratings(spark, data_dir)
    mean = df.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    return df.select("user_id", "movie_id", "rated_at",
                     F.coalesce(F.col("rating").cast("double"), F.lit(mean).cast("double")).alias("rating"))


def latest_ratings(df: DataFrame) -> DataFrame:
    """Known ratings, one per (user, movie): the latest, ties by the larger rating."""
    known = df.where(F.col("rating").isNotNull())
    best = known.groupBy("user_id", "movie_id").agg(
        F.max_by(F.col("rating"), F.struct("rated_at", "rating")).alias("rating"))
    return best


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Remainders are added, as the sum of two ids may not fit 64 bits.
    held = (F.col("user_id") % 5 + F.col("movie_id") % 5) % 5 == 0
    return df.where(~held), df.where(held)


def id_numbers(df: DataFrame, column: str) -> DataFrame | None:
    """A 32-bit number for each id of a column: its place in order.  None if the ids are such numbers themselves."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or -(2**31) <= low <= high < 2**31:
        return None
    return with_global_position(df.select(column).distinct(), [F.col(column)], "number").select(column, F.col("number").cast("int"))


def with_numbers(df: DataFrame, column: str, numbers: DataFrame | None) -> DataFrame:
    """``df`` with the numbers of the ids in ``column`` in their place."""
    return df if numbers is None else df.join(numbers, column).withColumn(column, F.col("number")).drop("number")


def with_ids(df: DataFrame, column: str, numbers: DataFrame | None) -> DataFrame:
    """``df`` with the ids of the numbers in ``column`` in their place."""
    if numbers is None:
        return df.withColumn(column, F.col(column).cast("long"))
    return df.join(numbers.select(F.col("number").alias(column), F.col(column).alias("_id")), column).withColumn(column, F.col("_id")).drop("_id")


def numbered_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame | None, DataFrame | None]:
    """Training and held-out ratings with numbers in place of ids, and the tables of both users' and movies' numbers."""
    df = ratings(spark, data_dir)
    users, movies = id_numbers(df, "user_id"), id_numbers(df, "movie_id")
    train, test = (with_numbers(with_numbers(part, "user_id", users), "movie_id", movies) for part in _split(latest_ratings(df)))
    return train, test, users, movies


def fit_als(train: DataFrame, rank: int = 10, reg: float = 0.01, seed: int = 11):
    from pyspark.ml.recommendation import ALS
    als = ALS(rank=rank, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", seed=seed, maxIter=10)
    return als.fit(train.select(F.col("user_id").cast("int").alias("user"), F.col("movie_id").cast("int").alias("item"),
                                F.col("rating").cast("float").alias("rating")))


#: Factors of a block, and rows of it that are compared with another block at once.
BLOCK, AT_ONCE = 16384, 256


def factor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The factors (id, features) of a task in rows of up to ``BLOCK`` ids and their vectors."""
    for table in (pa.Table.from_batches([b]) for b in batches):
        for first in range(0, len(table), BLOCK):
            part = table.slice(first, BLOCK).combine_chunks()
            ids, vectors = part["id"].to_numpy(), part["features"].combine_chunks().flatten().to_numpy()
            yield pa.RecordBatch.from_pydict({"ids": [ids.astype(np.int32).tobytes()], "vectors": [vectors.astype(np.float32).tobytes()]})


def best_in_blocks(k: int):
    """The ``k`` best items of each second block for each id of the first."""
    def run(batches):
        for batch in batches:
            for ids, vectors, items, factors in zip(*(c.to_pylist() for c in batch.columns)):
                ids, items = np.frombuffer(ids, np.int32), np.frombuffer(items, np.int32)
                left, right = (np.frombuffer(v, np.float32).reshape(n, -1) for v, n in ((vectors, len(ids)), (factors, len(items))))
                n = min(k, len(items))
                for first in range(0, len(ids), AT_ONCE):
                    scores = left[first:first + AT_ONCE] @ right.T
                    best = np.argpartition(scores, len(items) - n, axis=1)[:, len(items) - n:]
                    yield pa.RecordBatch.from_pydict({"id": np.repeat(ids[first:first + AT_ONCE], n), "item": items[best].ravel(),
                                                      "score": np.take_along_axis(scores, best, 1).ravel()})
    return run


def best_items(factors: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the highest predicted rating for every row of ``factors``: id, rank, item, score.

    Every pair is scored, block by block, as products of matrices.
    """
    ship_library(factors.sparkSession)
    left = factors.select("id", "features").mapInArrow(factor_blocks, "ids binary, vectors binary")
    right = items.select("id", "features").mapInArrow(factor_blocks, "ids binary, vectors binary").toDF("items", "factors")
    found = left.crossJoin(right).mapInArrow(best_in_blocks(k), "id int, item int, score float")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "item", "score")


def als_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 10, reg: float = 0.01) -> DataFrame:
    """Top-k movies for every training user from an explicit-feedback ALS model.

    Pairs with (user + movie) divisible by 5 are held out; ids may be any 64-bit integers.
    """
    train, _, users, movies = numbered_split(spark, data_dir)
    recs = fit_als(train, rank, reg).recommendForAllUsers(k)
    best = recs.select(F.col("user").alias("user_id"), F.posexplode("recommendations").alias("pos", "r")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.item").alias("movie_id"), F.col("r.rating").cast("float").alias("score"))
    return with_ids(with_ids(best, "user_id", users), "movie_id", movies).select("user_id", "rank", "movie_id", "score")


def als_movie_audiences(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users predicted to rate each training movie highest (the item side of the factorisation)."""
    train, _, users, movies = numbered_split(spark, data_dir)
    recs = fit_als(train).recommendForAllItems(k)
    best = recs.select(F.col("item").alias("movie_id"), F.posexplode("recommendations").alias("pos", "r")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.user").alias("user_id"), F.col("r.rating").cast("float").alias("score"))
    return with_ids(with_ids(best, "user_id", users), "movie_id", movies).select("movie_id", "rank", "user_id", "score")


def recommendation_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10, liked: float = 4.0) -> DataFrame:
    """Precision@k, NDCG@k and mean average precision of ALS top-k lists against held-out liked movies.

    Only users with such movies count, so only they get lists.
    """
    from pyspark.ml.evaluation import RankingEvaluator
    train, test, _, _ = numbered_split(spark, data_dir)
    truth = test.where(F.col("rating") >= liked).groupBy("user_id").agg(
        F.collect_set(F.col("movie_id").cast("double")).alias("label"))
    model = fit_als(train)
    best = best_items(model.userFactors.join(truth.select(F.col("user_id").cast("int").alias("id")), "id"), model.itemFactors, k)
    recs = best.groupBy(F.col("id").alias("user_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "item"))).alias("best")).select(
        "user_id", F.transform("best", lambda r: r["item"].cast("double")).alias("prediction"))
    both = recs.join(truth, "user_id").cache()
    rows = []
    for metric, name in [("precisionAtK", "precision_at_k"), ("ndcgAtK", "ndcg_at_k"), ("meanAveragePrecision", "map")]:
        ev = RankingEvaluator(predictionCol="prediction", labelCol="label", metricName=metric, k=k)
        rows.append((name, k, float(ev.evaluate(both))))
    both.unpersist()
    return spark.createDataFrame(rows, "metric string, k int, value double")


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

RATINGS_BUCKET_SAMPLE_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE ((user_id % 4) + 4) % 4 = 0"

BUCKET_RATINGS_TABLE_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings"

IMPUTE_MISSING_RATINGS_SQL = """
SELECT user_id, movie_id, rated_at, coalesce(CAST(rating AS DOUBLE), (SELECT avg(CAST(rating AS DOUBLE)) FROM ratings)) AS rating
FROM ratings"""
