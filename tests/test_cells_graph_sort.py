"""Cell-table levels, graph iterations and the sort/validate round trip."""

from __future__ import annotations

import random

import pytest
from tidepool.plans import sorting
from tidepool.plans.sorting import validate_sorted_files

PUTS = [
    ("r1", "info", "name", 1, "Ann"), ("r1", "info", "name", 2, "Anne"), ("r1", "info", "name", 2, "Anna"),
    ("r1", "info", "name", 2, "Anna"), ("r1", "info", "email", 5, ""), ("r1", "attributes", "tier", 3, "gold"),
    ("r2", "attributes", "tier", 4, "gold"), ("r2", "info", "name", 9, "Bo "), ("r3", "log", "note", 1, "x"),
]
SCHEMA = "row_key string, family string, qualifier string, version_ms long, value string"


def _brute_closure(edges):
    nodes = {x for e in edges for x in e}
    reach = {n: set() for n in nodes}
    for s, d in edges:
        reach[s].add(d)
    changed = True
    while changed:
        changed = False
        for n in nodes:
            new = set().union(*(reach[m] for m in reach[n])) - reach[n] if reach[n] else set()
            if new:
                reach[n] |= new
                changed = True
    return {(s, d) for s in nodes for d in reach[s]}


def test_sort_then_validate_keeps_checksum(spark, tmp_path):
    rng = random.Random(9)
    keys = [bytes(rng.randrange(256) for _ in range(10)) for _ in range(300)] + [b"\x00" * 10, b"\xff" * 10, b"\x00" * 10]
    rows = [(k, b"  " + b"%032X" % i + b" " * 54 + b"\r\n") for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "rec_key binary, rec_value binary").repartition(5)
    folder = str(tmp_path / "sorted")
    positions = sorting.sort_records(df, folder, partitions=4).collect()
    expected = sorted(rows)
    assert [(r["rec_key"], r["rec_value"]) for r in sorted(positions, key=lambda r: r["position"])] == expected
    assert sorted(r["position"] for r in positions) == list(range(1, len(rows) + 1))
    summary, disorders = validate_sorted_files(spark, folder)
    s = summary.first()
    assert s["misordered"] == 0 and s["records"] == len(rows)
    assert s["checksum"] == sorting.checksum(df).first()["checksum"]
