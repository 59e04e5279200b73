"""Numbers of 19 digits, with leading zeros or beyond the exact range of floating point, are read as they are.  The lines are made up."""

from __future__ import annotations

import pandas as pd

from tidepool.plans.listening import track_stats, top_k_tracks, valid_listens
from tidepool.streaming.counter import moving_averages

LONGEST = 2**63 - 1


def test_listening_counts_use_all_64_bits(spark, table_dir):
    lines = [f"{LONGEST} 7 1 0 0", "0000000000000000000000012 7 1 0 0", f"3 8 {LONGEST} 1 0", "3 8 2 0 0", f"3 9 {LONGEST} 0 0", f"{LONGEST + 1} 7 1 0 0", "-1 7 1 0 0", "٣ 7 1 0 0"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["track_id"]: (r["listeners"], r["plays"], r["scrobbles"]) for r in track_stats(valid_listens(df)).collect()}
    assert got == {7: (2, 2, 2), 8: (1, None, None), 9: (1, LONGEST, LONGEST)}
    assert [r["track_id"] for r in top_k_tracks(spark, table_dir(listen_lines=df), 2).collect()] == [9, 7]


def test_moving_average_is_exact():
    texts = ["9007199254740993", "1000000000000000000", None, "x", "-5", "+4", str(LONGEST), str(LONGEST), str(LONGEST), str(LONGEST + 1)]
    values = [9007199254740993, 10**18, None, None, -5, 4, LONGEST, LONGEST, LONGEST, None]
    expected, seen = [], []
    for v in values:
        seen += [] if v is None else [v]
        expected.append(int(sum(seen[-3:]) / len(seen[-3:])) if abs(sum(seen[-3:])) < 2**50 else sum(seen[-3:]) // len(seen[-3:]))
    window: list[int] = []
    assert list(moving_averages(texts, 3, window, None)) == expected and window == [LONGEST] * 3
    assert list(moving_averages(["-1", "0"], 3, [], 8)) == [-1, 0] and list(moving_averages([None], 3, [], 8)) == [8]
    assert pd.array(expected, dtype="Int64")[0] == values[0]
