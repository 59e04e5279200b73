"""Word statistics and pattern search over the ``documents`` corpus.

Words are produced by JVM-side ``split`` and counted with partially aggregated ``groupBy``,
so a hot word ("the") is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.text import lower_words, whitespace_words
from tidepool.operators.distribution import histogram_summary
from tidepool.operators.joins import join_bounded
from tidepool.operators.ranking import with_global_position
from tidepool.session import checkpoint_root, work_path
from tidepool.sources.tables import read_table


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["text"])


def words(texts: DataFrame, col: str = "text") -> DataFrame:
    """One row per word occurrence (case-sensitive, whitespace runs)."""
    return texts.select(F.explode(whitespace_words(F.col(col))).alias("word"))


def count_words(texts: DataFrame, col: str = "text") -> DataFrame:
    return words(texts, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count every word of the corpus, case-sensitively; written as ``word<TAB>count`` text."""
    counts = count_words(document_text(spark, data_dir))
    output = output or work_path(spark, "word_count")
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.text(output)
    # A tab never occurs inside a word, so the last tab separates the count.
    v = F.col("value")
    return spark.read.text(output).select(
        F.regexp_extract(v, "(?s)^(.*)\t([0-9]+)$", 1).alias("word"),
        F.regexp_extract(v, "(?s)^(.*)\t([0-9]+)$", 2).cast("long").alias("count"))


def word_count_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts as a lazy plan, without the text output."""
    return count_words(document_text(spark, data_dir))


def word_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words and their mean length in code points (64-bit totals)."""
    w = words(document_text(spark, data_dir))
    agg = w.agg(F.count(F.lit(1)).alias("words"), F.sum(F.length("word").cast("long")).alias("total"))
    return agg.select("words", F.when(F.col("words") > 0, F.col("total") / F.col("words")).cast("double").alias("mean_length"))


def word_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median of word length, from a histogram of lengths."""
    hist = words(document_text(spark, data_dir)).groupBy(F.length("word").alias("len")).agg(F.count(F.lit(1)).alias("n"))
    return histogram_summary(hist, "len", "n").select(F.col("n").alias("words"), F.col("median").cast("int").alias("median_length"))


def word_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of word length."""
    w = words(document_text(spark, data_dir))
    return w.agg(F.count(F.lit(1)).alias("words"), F.stddev_pop(F.length("word")).alias("stddev_length"))


def count_of_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct words occur exactly k times."""
    counts = count_words(document_text(spark, data_dir))
    return counts.groupBy(F.col("count").alias("occurrences")).agg(F.count(F.lit(1)).alias("words"))


def word_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and the minimum, lower median, maximum, mean and deviation of their counts."""
    counts = count_words(document_text(spark, data_dir))
    hist = counts.groupBy("count").agg(F.count(F.lit(1)).alias("n"))
    s = histogram_summary(hist, "count", "n")
    return s.select(F.col("n").alias("distinct_words"), F.col("min").alias("min_count"),
                    F.col("median").alias("median_count"), F.col("max").alias("max_count"),
                    F.col("mean").alias("mean_count"), F.col("stddev_pop").alias("stddev_count"))


def grep_count(spark: SparkSession, data_dir: str, pattern: str = "[A-Z][a-z]+", group: int = 0) -> DataFrame:
    """Count each distinct match of ``pattern`` (non-overlapping, left to right), most frequent first.

    The rank is a global position over (count desc, match asc), computed without a
    single-partition window.
    """
    texts = document_text(spark, data_dir)
    matches = texts.select(F.explode(F.regexp_extract_all(F.col("text"), F.lit(pattern), F.lit(group))).alias("match"))
    counts = matches.where(F.col("match") != "").groupBy("match").agg(F.count(F.lit(1)).alias("count"))
    ranked = with_global_position(counts, [F.col("count").desc(), F.col("match")], "rank")
    return ranked.select("match", "count", "rank")


def document_term_weights(spark: SparkSession, data_dir: str, min_df: int = 2) -> DataFrame:
    """Term counts and inverse document frequency over the vocabulary of terms in >= ``min_df`` documents.

    weight = tf * ln((N + 1) / (df + 1)).  Texts are exchanged by document, so their words are counted where they are split.  The
    vocabulary is stored and joined after a size check: broadcast when bounded, else a shuffle join that adaptive
    execution splits for hot terms.
    """
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"], spread=False)
    n_docs = docs.count()
    tf = (docs.repartition("doc_id").select("doc_id", F.explode(lower_words(F.col("text"))).alias("term"))
          .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df).checkpoint()
    joined = join_bounded(tf, df_, "term")
    weight = F.col("tf") * F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    return joined.select("doc_id", "term", "tf", "df", weight.alias("weight"))


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

WORDS_SQL = """words AS (
  SELECT unnest(list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '')) AS word
  FROM documents WHERE text IS NOT NULL)"""

WORD_COUNT_SQL = f"WITH {WORDS_SQL} SELECT word, count(*) AS count FROM words GROUP BY word"

WORD_MEAN_SQL = f"""WITH {WORDS_SQL}
SELECT count(*) AS words, CASE WHEN count(*) > 0 THEN sum(length(word))::DOUBLE / count(*) END AS mean_length FROM words"""

WORD_MEDIAN_SQL = f"""WITH {WORDS_SQL}, l AS (SELECT length(word) AS len, row_number() OVER (ORDER BY length(word)) AS pos,
                                                   count(*) OVER () AS n FROM words)
SELECT (SELECT count(*) FROM words) AS words,
       (SELECT CAST(min(len) AS INTEGER) FROM l WHERE pos = floor((n + 1) / 2)) AS median_length"""

WORD_STDDEV_SQL = f"WITH {WORDS_SQL} SELECT count(*) AS words, stddev_pop(length(word)) AS stddev_length FROM words"

COUNT_OF_COUNTS_SQL = f"""WITH {WORDS_SQL}, c AS (SELECT word, count(*) AS k FROM words GROUP BY word)
SELECT k AS occurrences, count(*) AS words FROM c GROUP BY k"""

WORD_FREQUENCY_SUMMARY_SQL = f"""WITH {WORDS_SQL}, c AS (SELECT word, count(*) AS k FROM words GROUP BY word),
o AS (SELECT k, row_number() OVER (ORDER BY k) AS pos, count(*) OVER () AS n FROM c)
SELECT count(*) AS distinct_words, min(k) AS min_count,
       (SELECT min(k) FROM o WHERE pos = floor((n + 1) / 2)) AS median_count,
       max(k) AS max_count, avg(k) AS mean_count, stddev_pop(k) AS stddev_count FROM c"""

GREP_COUNT_SQL = """
WITH m AS (SELECT unnest(regexp_extract_all(text, '[A-Z][a-z]+')) AS match FROM documents WHERE text IS NOT NULL),
c AS (SELECT match, count(*) AS count FROM m WHERE match <> '' GROUP BY match)
SELECT match, count, row_number() OVER (ORDER BY count DESC, match) AS rank FROM c"""

DOCUMENT_TERM_WEIGHTS_SQL = """
WITH t AS (SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(text), '[ \t\n\r\f\v]+'), lambda x: x <> '')) AS term
           FROM documents WHERE text IS NOT NULL),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term HAVING count(*) >= 2),
n AS (SELECT count(*) AS n FROM documents)
SELECT tf.doc_id, tf.term, tf.tf, df.df, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df ON tf.term = df.term, n"""
