"""Fixed-length record files are read in ranges, whatever their size, and checked as a whole."""

from __future__ import annotations

import random

import pytest

from tidepool.plans import sorting
from tidepool.sources.fixed_records import RECORD_LENGTH, read_fixed_records


def records(n, seed=1):
    rng = random.Random(seed)
    return [rng.randbytes(RECORD_LENGTH) for _ in range(n)]


@pytest.mark.parametrize("split_bytes", [1, 700, 64 << 20])
def test_ranges_join_up(spark, tmp_path, split_bytes):
    files = {"part-0": records(25), "part-1": [], "part-2": records(7, 2)}
    for name, content in files.items():
        (tmp_path / name).write_bytes(b"".join(content))
    (tmp_path / "notes.txt").write_bytes(b"not a record")
    got = read_fixed_records(spark, str(tmp_path), split_bytes)
    assert got.rdd.getNumPartitions() == {1: 32, 700: 5, 64 << 20: 2}[split_bytes]
    assert {(r["file"], r["idx"]): bytes(r["rec_key"] + r["rec_value"]) for r in got.collect()} == {
        (name, i): content for name, rows in files.items() for i, content in enumerate(rows)}


def test_partial_record_is_an_error(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"x" * 250)
    with pytest.raises(ValueError, match="250 bytes"):
        sorting.validate_sort(spark, "", str(tmp_path))


@pytest.mark.parametrize("run_records", [1, 3, 1000])
def test_every_disorder_is_found_once(spark, tmp_path, run_records):
    files = [sorted(records(40)), records(150, 2), sorted(records(9, 3))]
    for i, content in enumerate(files):
        (tmp_path / f"part-{i}").write_bytes(b"".join(content))
    flat = [(f"part-{i}", j, r[:10]) for i, content in enumerate(files) for j, r in enumerate(content)]
    expected = {(b[0], b[1], "within file" if a[0] == b[0] else "across files") for a, b in zip(flat, flat[1:]) if b[2] < a[2]}
    summary, disorders = sorting.validate_sorted_files(spark, str(tmp_path), run_records)
    got = [tuple(r) for r in disorders.collect()]
    assert len(got) == len(expected) > 50 and set(got) == expected
    assert summary.first()["misordered"] == len(expected) and summary.first()["records"] == len(flat)


def test_report_lists_all_disorders(spark, tmp_path):
    folder, report = tmp_path / "files", str(tmp_path / "report")
    folder.mkdir()
    (folder / "part-0").write_bytes(b"".join(sorted(records(300), reverse=True)))
    assert sorting.validate_sort(spark, "", str(folder), report).first()["misordered"] == 299
    assert spark.read.parquet(report).count() == 299
