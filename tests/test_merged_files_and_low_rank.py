"""Files with differing columns read as one table; vectors rebuilt from a few numbers."""

from __future__ import annotations

import numpy as np
import pytest
from tidepool.sources.files import read_merged_schema


@pytest.mark.parametrize("swapped", [False, True])
def test_all_columns_whichever_file_comes_first(spark, tmp_path, swapped):
    root = str(tmp_path / "t")
    first, second = ("b", "a") if swapped else ("a", "b")
    spark.sql("SELECT 1 AS id, 'x' AS `old.name`").write.parquet(f"{root}/part={first}")
    spark.sql("SELECT 2 AS id, 2.5D AS added").write.parquet(f"{root}/part={second}")
    spark.sql("SELECT 3 AS id, true AS never WHERE false").write.parquet(f"{root}/part=c")
    got = read_merged_schema(spark, root)
    assert got.columns == ["added", "id", "never", "old.name", "part"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [(None, 1, None, "x", first), (2.5, 2, None, None, second)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Vectors near a plane, among them a zero, a null, a short one and one with a null element."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 2)) @ rng.normal(size=(2, 6)) * 3 + rng.normal(size=(80, 6)) * 0.1
    rows = [(i, [float(v) for v in r], "l") for i, r in enumerate(x)] + [(90, [0.0] * 6, None), (91, None, "l"), (92, [1.0], "l"), (93, [None] + [1.0] * 5, "l")]
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").write.parquet(f"{path}/embeddings.parquet")
    return path
