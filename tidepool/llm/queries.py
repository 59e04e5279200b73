"""Queries that apply the operators to whole tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm import common_lines, near_duplicates, packing, pages, phrases, pieces, private, quality, resampling, rules, search, token_files, tokens
from tidepool.llm.corpus import read, tokenizer_text
from tidepool.session import work_path

LOWER_CASE, BYTE_LEVEL = "word_bpe_49k.json", "byte_bpe_50k.json"


def adaptive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept under limits learnt per language and source."""
    return rules.apply_rules(read(spark, data_dir, "documents", "doc_id", "text", "lang", "source"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids as compressed token files, read the files back and digest each document's ids."""
    path = work_path(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents", "doc_id", "text"), path, tokenizer_text(LOWER_CASE), end_id=2)
    return token_files.token_digests(spark, path)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return pieces.count_pieces(read(spark, data_dir, "documents", "doc_id", "text"), tokenizer_text(LOWER_CASE))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_texts(read(spark, data_dir, "documents", "doc_id", "text"), tokenizer_text(BYTE_LEVEL), end_id=2)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    return tokens.round_trip(read(spark, data_dir, "documents", "doc_id", "text"), tokenizer_text(BYTE_LEVEL))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it stands for the group."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))


def held_out(key: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the documents labelled as good, without those held out."""
    return read(spark, data_dir, "labels", "doc_id", "quality").where((F.col("quality") == 1) & ~held_out()).select("doc_id")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from a score of 0.7."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    scores = quality.score_documents(docs, trusted_documents(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, and the words that disclose it."""
    return private.private_spans(read(spark, data_dir, "documents", "doc_id", "text"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return pages.main_text(read(spark, data_dir, "pages", "page_id", "url", "html"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 50."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return search.search(docs, docs.where(F.col("doc_id") % 50 == 0))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without the lines that ten or more documents have."""
    kept = common_lines.drop_common_lines(read(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth of the documents drawn by it."""
    return resampling.resample(read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "benchmark", "text"))


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set phrases of each language's documents."""
    return phrases.collocations(read(spark, data_dir, "documents", "text", "lang"))
