"""Gap-based sessionisation that stays balanced when one key holds a large share of events.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts all of a key's events into one task.
Here each key's timeline is cut into fixed time chunks; the gap test and the running session
count run per (key, chunk), and only one summary row per chunk (first and last time, number
of session starts) is ranked per key to stitch the chunks together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap: int, chunk: int | None = None,
               tiebreak: list[str] | None = None, session_col: str = "session") -> DataFrame:
    """Number sessions from 0 per ``key``; a new session starts when an event comes strictly more
    than ``gap`` after the previous one.  ``ts`` is an integer time (e.g. epoch milliseconds)."""
    chunk = chunk or max(gap * 48, 1)
    order = [F.col(ts)] + [F.col(c) for c in (tiebreak or [])]
    c = df.withColumn("_chunk", F.floor(F.col(ts) / F.lit(chunk)))
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    c = c.withColumn("_prev", F.lag(ts).over(w))
    c = c.withColumn("_start_local", F.when(F.col("_prev").isNotNull() & (F.col(ts) - F.col("_prev") > gap), 1).otherwise(0))
    c = c.withColumn("_local", F.sum("_start_local").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per (key, chunk): its first and last time and how many sessions start inside it.
    chunks = c.groupBy(key, "_chunk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                          F.sum("_start_local").alias("_starts"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(wc))
    chunks = chunks.withColumn("_opens", F.when(F.col("_prev_last").isNotNull() & (F.col("_first") - F.col("_prev_last") > gap), 1).otherwise(0))
    chunks = chunks.withColumn("_base", F.coalesce(F.sum(F.col("_starts") + F.col("_opens")).over(
        wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_opens"))
    joined = c.join(chunks.select(key, "_chunk", "_base"), [key, "_chunk"])
    return (joined.withColumn(session_col, (F.col("_base") + F.col("_local")).cast("int"))
            .drop("_chunk", "_prev", "_start_local", "_local", "_base"))


def session_summary(sessions: DataFrame, key: str, ts: str, session_col: str = "session") -> DataFrame:
    return sessions.groupBy(key, session_col).agg(
        F.min(ts).alias("start_ms"), (F.max(ts) - F.min(ts)).alias("duration_ms"), F.count(F.lit(1)).alias("events"))
