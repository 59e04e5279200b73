"""From raw documents to packed training sequences: filter, de-duplicate, redact, pack.

``STAGES`` lists (name, function); each function takes ``(spark, docs, data_dir)`` and returns a table
that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm import near_duplicates, packing, private, quality, rules
from tidepool.llm.corpus import tokenizer_text
from tidepool.llm.queries import BYTE_LEVEL, trusted_documents
from tidepool.session import work_path
from tidepool.sources.tables import table_path


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the quality classifier finds more likely good than not."""
    return quality.keep_good(docs, trusted_documents(spark, data_dir))


def drop_outliers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents within the limits of their language and source."""
    return rules.keep_passing(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8; about 1 in 100,000 pairs at 0.8 share no table."""
    return near_duplicates.keep_first(docs, percent=80, half_keys=12)


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts; n_chars follows the new text."""
    clean = private.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the texts' tokens in sequences of 1024."""
    return packing.pack_texts(docs, tokenizer_text(BYTE_LEVEL), end_id=2)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("quality rules", drop_outliers),
    ("near-duplicates", drop_copies),
    ("personal data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        path = work_path(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
