"""Extension points: user functions registered with Spark, run vectorised where possible.

* scalar functions are Arrow-batched pandas UDFs, registered by name for SQL;
* JVM static methods are called through ``reflect`` without leaving the JVM;
* user aggregates run in two phases (partial states per slice of a group, then merge), so a hot
  group is reduced in many tasks before its final merge;
* table functions emit zero or more rows per input row;
* external programs read and write tab-separated rows through ``TRANSFORM``;
* grouped reducers see one key's rows in a fixed order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def scalar_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Register a vectorised scalar (or predicate) function under ``name``; SQL names are case-insensitive."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def invoke_static(cls: str, method: str, *cols: Column) -> Column:
    """Call a public static JVM method by name (e.g. ``java.lang.Math``, ``abs``)."""
    return F.reflect(F.lit(cls), F.lit(method), *cols)


@dataclass
class AggregateSpec:
    """A user aggregate: ``init() -> state``, ``update(state, values: pd.Series) -> state``,
    ``merge(a, b) -> state`` and ``finish(state) -> value``.  States must be JSON-serialisable."""
    init: Callable[[], Any]
    update: Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


def aggregate_udf(df: DataFrame, key: str, value: str, spec: AggregateSpec, result_type: str = "double",
                  slices: int = 16) -> DataFrame:
    """Apply a user aggregate per ``key`` with partial aggregation; nulls are skipped.

    Phase 1 folds each (key, slice) into a state; phase 2 merges a key's states (at most
    ``slices`` of them) and finishes.  No task ever holds a whole hot group.
    """
    import json
    from tidepool.session import ship_library
    ship_library(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        state = spec.update(spec.init(), pdf[value].dropna())
        return pd.DataFrame({key: [pdf[key].iloc[0]], "state": [json.dumps(state)]})

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        state = spec.init()
        for s in pdf["state"]:
            state = spec.merge(state, json.loads(s))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "result": [spec.finish(state)]})

    salted = df.select(key, value, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(slices)).alias("_slice"))
    states = salted.groupBy(key, "_slice").applyInPandas(partial, f"{key} {key_type}, state string")
    return states.groupBy(key).applyInPandas(final, f"{key} {key_type}, result {result_type}")


# The two example aggregates: maximum and mean.
MAX_AGGREGATE = AggregateSpec(
    init=lambda: None,
    update=lambda s, v: (None if len(v) == 0 else float(v.max())) if s is None else (s if len(v) == 0 else max(s, float(v.max()))),
    merge=lambda a, b: b if a is None else a if b is None else max(a, b),
    finish=lambda s: s,
)
MEAN_AGGREGATE = AggregateSpec(
    init=lambda: [0.0, 0],
    update=lambda s, v: [s[0] + float(v.sum()), s[1] + int(v.count())],
    merge=lambda a, b: [a[0] + b[0], a[1] + b[1]],
    finish=lambda s: s[0] / s[1] if s[1] else None,
)


def table_udf(df: DataFrame, fn: Callable[..., Any], schema: str, cols: list[str]) -> DataFrame:
    """Zero or more output rows per input row from a Python generator ``fn(*values)``.

    Runs as ``mapInPandas`` over Arrow batches; the input columns are carried into the output.
    """
    from pyspark.sql.types import StructType
    out_schema = StructType.fromDDL(schema)
    in_fields = [df.schema[c] for c in cols]
    full = StructType(in_fields + list(out_schema.fields))

    def run(batches):
        for pdf in batches:
            rows = []
            for vals in pdf[cols].itertuples(index=False, name=None):
                for produced in fn(*vals):
                    rows.append((*vals, *produced))
            yield pd.DataFrame(rows, columns=[f.name for f in full.fields])

    return df.select(*cols).mapInPandas(run, full)


def script_transform(df: DataFrame, command: str, schema: str, cols: list[str] | None = None) -> DataFrame:
    """Pipe rows as tab-separated text through an external program and read its output rows.

    Input is partitioned and sorted by its first column first, so a reducer-style script
    sees each key's rows together.
    """
    spark = df.sparkSession
    cols = cols or df.columns
    view = f"_transform_input_{abs(hash((command, tuple(cols)))) % 10**8}"
    df.repartition(cols[0]).sortWithinPartitions(*cols).createOrReplaceTempView(view)
    col_list = ", ".join(f"`{c}`" for c in cols)
    return spark.sql(f"SELECT TRANSFORM({col_list}) USING '{command}' AS ({schema}) FROM {view}")


def grouped_reduce(df: DataFrame, key: str, order: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A user reducer over each key's rows sorted by ``order`` (one pandas frame per key)."""
    from tidepool.session import ship_library
    ship_library(df.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="stable").reset_index(drop=True))

    return df.groupBy(key).applyInPandas(run, schema)
