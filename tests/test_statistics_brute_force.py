"""Statistics and model jobs checked against direct NumPy computations on the sf0.01 tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from tidepool.plans import  ratings
from tidepool.sources.tables import read_table


def _pava_decreasing(xs, ys):
    order = np.argsort(xs)
    xv, yv = np.asarray(xs)[order], np.asarray(ys, dtype=float)[order]
    ux, inv = np.unique(xv, return_inverse=True)
    sums = np.bincount(inv, weights=yv)
    cnts = np.bincount(inv).astype(float)
    blocks = []  # [sum, count, first index, last index] merged while increasing
    for i in range(len(ux)):
        blocks.append([sums[i], cnts[i], i, i])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] < blocks[-1][0] / blocks[-1][1]:
            s, c, a, _ = blocks[-2]
            s2, c2, _, b = blocks.pop()
            blocks[-1] = [s + s2, c + c2, a, b]
    fit = np.empty(len(ux))
    for s, c, a, b in blocks:
        fit[a:b + 1] = s / c
    return dict(zip(ux, fit))


def test_stratified_rating_sample_sizes(spark, sf001):
    got = ratings.stratified_rating_sample(spark, sf001).toPandas()
    full = read_table(spark, sf001, "ratings").toPandas()
    n = full["rating"].value_counts()
    assert got["rating"].isna().sum() == 0
    assert got["rating"].value_counts().sort_index().to_dict() == {k: math.ceil(0.1 * v) for k, v in n.sort_index().items()}
