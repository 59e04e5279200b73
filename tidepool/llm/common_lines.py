"""Lines that many documents share, such as menus and notices, deleted by column expressions alone.

Each document's distinct lines are hashed and counted, so that the exchange holds one short row for a line and task,
not one for a line and document.  The documents keep their other lines in their old order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.corpus import settle
from tidepool.operators.joins import join_by_count

BLANKS = " \t\n\x0b\f\r"


def line_keys(text: Column) -> Column:
    """The lines of ``text`` as they are compared: without blanks at both ends, A-Z in lower case."""
    stripped = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)))
    ascii_only = lambda line: F.octet_length(line) == F.length(line)
    return F.transform(stripped, lambda line: F.when(ascii_only(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)))


def _hash(line: str) -> Column:
    """128 bits, so that different lines of a corpus never meet."""
    return F.unhex(F.substring(F.sha2(line, 256), 1, 32)).alias("_line")


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """``key``, n_lines (before), n_dropped, and ``text`` without the lines found in ``least_documents`` documents or more.

    Lines shorter than ``least_length`` code points always stay.  Each row is a document of its own, also if its key
    or the whole row repeats or the key is null.  A null or empty text is one empty line.  Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    long_enough = F.length("line") >= least_length
    found = rows.select(F.explode(F.array_distinct(line_keys(F.col("_text")))).alias("line")).where(long_enough)
    common = settle(found.select(_hash("line")).groupBy("_line").agg(F.count(F.lit(1)).alias("_documents"))
                    .where(F.col("_documents") >= least_documents))

    # Which lines go depends on the text alone, so the key and a digest of the text tell rows apart well enough.
    rows = rows.select("_key", "_text", F.sha2("_text", 256).alias("_digest"))
    places = rows.select("_key", "_digest", F.posexplode(line_keys(F.col("_text"))).alias("_at", "line")).where(long_enough)
    dropped = (join_by_count(places.select("_key", "_digest", "_at", _hash("line")), common, "_line", "_documents")
               .groupBy(F.col("_key").alias("_k"), F.col("_digest").alias("_d")).agg(F.collect_set("_at").alias("_dropped")))

    lines = rows.select("_key", "_digest", F.split("_text", "\n").alias("_lines"))
    joined = lines.join(dropped, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_digest") == F.col("_d")), "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped"), lambda at: F.get("_lines", at))
    return joined.select(
        F.col("_key").alias(key), F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(kept), "\n").alias(text))
