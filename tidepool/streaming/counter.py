"""Moving average of counter values carried across micro-batches with keyed state."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.session import ship_library, work_path
from tidepool.streaming.sinks import land
from tidepool.streaming.words import topic_stream

INTEGER = re.compile(r"[+-]?[0-9]+")
OUTPUT_SCHEMA = "msg_partition int, msg_offset long, moving_avg long"
STATE_SCHEMA = "window array<long>, last long"


def counter_value(text: str | None) -> int | None:
    """An optionally signed decimal integer that fits 64 bits."""
    value = int(text) if text and INTEGER.fullmatch(text) else None
    return value if value is not None and -2**63 <= value < 2**63 else None


def moving_averages(texts: Iterable[str | None], n: int, window: list[int], last: int | None) -> Iterator[int | None]:
    """The mean of the last ``n`` values at each record, in exact integers and truncated toward zero.

    ``window`` holds the values of the previous batch and is brought up to date; ``last`` is its last mean, which
    records without a value repeat.
    """
    total = sum(window)
    for text in texts:
        value = counter_value(text)
        if value is not None:
            window.append(value)
            total += value - (window.pop(0) if len(window) > n else 0)
            last = abs(total) // len(window) * (1 if total >= 0 else -1)
        yield last


def _update(n: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        window, last = ([], None)
        if state.exists:
            w, l = state.get
            window, last = [int(v) for v in (w if w is not None else [])], (None if l is None or pd.isna(l) else int(l))
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("msg_offset", kind="stable")
        means = list(moving_averages(pdf["msg_value"].where(pdf["msg_value"].notna(), None), n, window, last))
        state.update((window, means[-1] if means else last))
        yield pd.DataFrame({"msg_partition": pdf["msg_partition"].astype("int32").to_numpy(),
                            "msg_offset": pdf["msg_offset"].astype("int64").to_numpy(),
                            "moving_avg": pd.array(means, dtype="Int64")})
    return update


def counter_moving_average(spark: SparkSession, data_dir: str, n: int = 3, output: str | None = None) -> DataFrame:
    """Moving average of the last ``n`` parseable counter values per topic partition.

    State per partition (the last ``n`` values and the last mean) lives in the checkpoint,
    so the window continues across micro-batches and restarts.
    """
    ship_library(spark)
    output = output or work_path(spark, "counter_moving_average")
    records = topic_stream(spark, data_dir, "counter").select("msg_partition", "msg_offset", "msg_value")
    averaged = records.groupBy("msg_partition").applyInPandasWithState(
        _update(n), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    land(averaged, f"{output}/averages", f"{output}/_checkpoint")
    return spark.read.parquet(f"{output}/averages")


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

COUNTER_MOVING_AVERAGE_SQL = """
WITH c AS (SELECT DISTINCT msg_partition, msg_offset, msg_value FROM topic_messages WHERE topic = 'counter'),
p AS (SELECT *, coalesce(regexp_full_match(msg_value, '[+-]?[0-9]+') AND TRY_CAST(msg_value AS BIGINT) IS NOT NULL, false) AS ok FROM c),
g AS (SELECT msg_partition, msg_offset, CAST(msg_value AS BIGINT) AS v FROM p WHERE ok),
a AS (SELECT msg_partition, msg_offset, sum(v) OVER w AS s, count(*) OVER w AS n FROM g
      WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
m AS (SELECT p.msg_partition, p.msg_offset, CAST(trunc(a.s / a.n) AS BIGINT) AS v
      FROM p LEFT JOIN a ON p.msg_partition = a.msg_partition AND p.msg_offset = a.msg_offset)
SELECT msg_partition, msg_offset,
       last_value(v IGNORE NULLS) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moving_avg
FROM m"""
