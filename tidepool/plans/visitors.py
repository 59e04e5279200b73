"""How visitors behave over time, from the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.operators.sessions import sessionize
from tidepool.operators.survival import fit_survival
from tidepool.session import checkpoint_root
from tidepool.sources.tables import read_table

SESSION_GAP_MS = 1_800_000
HOUR_MS = 3_600_000


def visits(clicks: DataFrame) -> DataFrame:
    """One row per session: its distinct clicks, whether the visitor came back, and how long they have been away.

    Sessions of one address lie over half an hour apart, so even a robot has a bounded number of them.
    """
    sessions = sessionize(clicks.distinct(), "ip", "ts_ms", SESSION_GAP_MS, tiebreak=["url"]).groupBy("ip", "session").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("_last"))
    latest = clicks.agg(F.max("ts_ms")).first()[0]
    following = F.lead("_first").over(Window.partitionBy("ip").orderBy("session"))
    away = (F.coalesce("_next", F.lit(latest).cast("long")) - F.col("_last")) / HOUR_MS
    return sessions.withColumn("_next", following).select(
        "ip", "session", "clicks", F.col("_next").isNotNull().alias("returned"), away.alias("away_hours"))


def visitor_return_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time away after each session, with the times by which 30 % and 60 % of such visitors are back.

    Visitors who haven't returned yet count with the time they have been away at least.  The times depend on the number
    of clicks in the session; they are null if no visitor ever returned.
    """
    checkpoint_root(spark)
    sessions = visits(read_table(spark, data_dir, "click_log")).checkpoint().withColumn("log_clicks", F.log("clicks"))
    model = fit_survival(sessions, "away_hours", "returned", ["log_clicks"])
    back = {f"hours_{p}": model.quantile(p / 100) if model else F.lit(None).cast("double") for p in (30, 60)}
    return sessions.withColumns(back).drop("log_clicks")
