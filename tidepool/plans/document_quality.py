"""What separates good documents from bad ones: scores at every threshold, and the telling words."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.text import lower_words, whitespace_words
from tidepool.operators import metrics
from tidepool.operators.features import chi_square_terms
from tidepool.operators.joins import join_by_count
from tidepool.plans.documents import labelled
from tidepool.session import work_path


def quality_score_thresholds(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score held-out documents and show how good a filter each score would make as threshold.

    The classifier learns from the words of the documents whose id isn't divisible by 5.  It is saved under
    ``output``/model and loaded again to score the rest.  ``output``/areas holds the areas under the ROC and the
    precision-recall curve.  One row per held-out document: its score, and precision, recall, false positive rate, F1 and F2 of
    taking all documents that score at least as high.
    """
    output = output or work_path(spark, "quality_thresholds")
    words = labelled(spark, data_dir).select("doc_id", F.col("quality").cast("int").alias("quality"),
                                             lower_words(F.coalesce("text", F.lit(""))).alias("words"))
    held_out = F.col("doc_id") % 5 == 0
    steps = Pipeline(stages=[HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 18),
                             LogisticRegression(labelCol="quality", maxIter=30, regParam=0.01)])
    steps.fit(words.where(~held_out)).write().save(f"{output}/model")

    score = vector_to_array("probability")[1].alias("score")
    scored = PipelineModel.load(f"{output}/model").transform(words.where(held_out)).select("doc_id", "quality", score)
    scored.write.parquet(f"{output}/scores")
    scored = spark.read.parquet(f"{output}/scores")
    counts = metrics.threshold_counts(scored, "score", "quality")
    roc, pr = metrics.curve_areas(counts)
    spark.createDataFrame([(roc, pr)], "area_under_roc double, area_under_pr double").coalesce(1).write.parquet(f"{output}/areas")

    rated = metrics.precision_recall(counts, (1.0, 2.0)).withColumnRenamed("threshold", "score")
    return join_by_count(scored, rated, "score", "n").select(
        "doc_id", "quality", "score", "precision", "recall", "false_positive_rate", "f1", "f2")


def quality_words(spark: SparkSession, data_dir: str, k: int = 50, output: str | None = None) -> DataFrame:
    """The ``k`` words whose presence depends most on a document's quality, by chi-square.

    ``output`` gets every labelled document reduced to these words, in their order in the text.
    """
    output = output or work_path(spark, "quality_words")
    documents = labelled(spark, data_dir).select("doc_id", "quality", whitespace_words(F.lower(F.coalesce("text", F.lit("")))).alias("words"))
    best = chi_square_terms(documents, "words", F.col("quality") == 1, k)
    chosen = F.array(*(F.lit(r["term"]) for r in best.select("term").collect())).cast("array<string>")  # k words
    documents.select("doc_id", "quality", F.filter("words", lambda w: F.array_contains(chosen, w)).alias("words")).write.parquet(output)
    return best.select("rank", F.col("term").alias("word"), F.col("rows_with").alias("documents"), F.col("true_with").alias("good_documents"), "statistic")


#: Equivalent of ``quality_words`` with its default k.
QUALITY_WORDS_SQL = r"""
WITH d AS (
    SELECT l.quality = 1 AS good, list_distinct(list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[ \t\n\r\f]+'), lambda w: w <> '')) AS words
    FROM documents JOIN labels l USING (doc_id) WHERE l.quality IS NOT NULL),
t AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (good)::DOUBLE AS g FROM d),
w AS (SELECT word, count(*) AS documents, count(*) FILTER (good) AS good_documents FROM (SELECT good, unnest(words) AS word FROM d) GROUP BY word),
s AS (
    SELECT word, documents, good_documents,
           round(n * pow(good_documents * (n - g - documents + good_documents) - (documents - good_documents) * (g - good_documents), 2)
                 / (documents::DOUBLE * (n - documents) * g * (n - g)), 6) AS statistic
    FROM w, t WHERE documents < n AND g BETWEEN 1 AND n - 1)
SELECT (row_number() OVER (ORDER BY statistic DESC, word))::INT AS rank, word, documents, good_documents, statistic
FROM s ORDER BY rank LIMIT 50
"""
