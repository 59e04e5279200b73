"""Side counters collected while a job runs, without a second pass over the data.

Counters are Spark observed metrics under a name: they are computed by the same tasks that
compute the job and reported with the query's completion (listeners and the event log show
them).  Named metrics are used rather than ``Observation`` objects, which attach a manager to
the session that cannot be serialised and then break later jobs that capture the session
(for example cross-validated logistic models).  ``count_conditions`` returns the same counts
as a one-row DataFrame when a caller needs the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def count_when(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def observe_counters(df: DataFrame, name: str, **conditions: Column) -> tuple[DataFrame, str]:
    """Attach named counters (rows, and one per condition) that are reported when ``df`` runs."""
    exprs = [count_when(c).alias(k) for k, c in conditions.items()]
    return df.observe(name, F.count(F.lit(1)).alias("rows"), *exprs), name


def count_conditions(df: DataFrame, **conditions: Column) -> DataFrame:
    """The same counters as one row, for callers that need their values."""
    return df.agg(F.count(F.lit(1)).alias("rows"), *[count_when(c).alias(k) for k, c in conditions.items()])
