"""Singular value decomposition of a tall matrix that is a table: many rows, each a vector of moderate length."""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, functions as F


def row_matrix(df: DataFrame, features: str = "features") -> RowMatrix:
    """The vectors of a column as a distributed matrix; they never pass through Python."""
    return RowMatrix(MLUtils.convertVectorColumnsFromML(df.select(features), features))


def singular_axes(df: DataFrame, k: int, features: str = "features") -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values and, as rows, their right singular vectors.

    Tasks add up the products of columns; only that square matrix, as wide as a vector is long, comes to the driver.
    """
    values, vectors = np.linalg.eigh(row_matrix(df, features).computeGramianMatrix().toArray())
    order = np.argsort(values)[::-1][:k]
    return np.sqrt(np.maximum(values[order], 0.0)), vectors[:, order].T


def _times(matrix: np.ndarray, vector: str) -> Column:
    """The matrix times an array column."""
    rows = F.array(*(F.array(*(F.lit(float(c)) for c in row)) for row in matrix))
    return F.transform(rows, lambda row: F.aggregate(F.zip_with(row, F.col(vector), lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x))


def low_rank(df: DataFrame, vector: str, values: np.ndarray, axes: np.ndarray) -> DataFrame:
    """``df`` with ``u``, each row's left singular entries, and ``approximation``, the row rebuilt from them.

    Where a singular value is 0, up to rounding, the entries are 0: no row has a part along that axis.
    """
    floor = (values[0] if len(values) else 0.0) * 1e-7
    inverse = F.array(*(F.lit(float(1 / v) if v > floor else 0.0) for v in values))
    along = df.withColumn("_along", _times(axes, vector))
    return along.select(*df.columns, F.zip_with("_along", inverse, lambda a, b: a * b).alias("u"), _times(axes.T, "_along").alias("approximation"))
