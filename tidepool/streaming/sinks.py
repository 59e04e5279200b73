"""Streaming sinks and the helpers that run a query over everything available."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.session import stream_settings


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all data present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def land(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
         partition_by: list[str] | None = None) -> None:
    """Write a stream to files with Spark's exactly-once file sink, then stop when caught up."""
    w = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with stream_settings(stream.sparkSession):
        q = w.trigger(availableNow=True).start()
    run_until_caught_up(q)


def batch_table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch into its own ``batch=<id>`` folder.

    A replayed batch overwrites its own folder, so retries never duplicate rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", finished: Callable[[], bool] | None = None) -> None:
    """Give each micro-batch to ``fn`` until all data present is processed, or until ``finished`` says so."""
    with stream_settings(stream.sparkSession):
        q = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    while finished and not q.awaitTermination(1):
        if finished():
            q.stop()
    run_until_caught_up(q)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by ``batch_table_writer``; empty (with ``schema``) if nothing was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if schema is None or exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str], batch_col: str = "batch") -> DataFrame:
    """Collapse an update log to the newest version of each key (largest batch id)."""
    values = [c for c in df.columns if c not in keys and c != batch_col]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(batch_col)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
