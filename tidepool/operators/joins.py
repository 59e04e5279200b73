"""Joins whose physical strategy depends on a measured bound, not on a guess."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A side is replicated to every task only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; the count stops early past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a side that is usually small.

    When the side is proven to hold at most ``max_rows`` rows it is broadcast, so the big side
    is never shuffled and a hot key on it costs nothing extra.  Otherwise both sides shuffle on
    the key and adaptive execution splits skewed partitions.
    """
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti") and fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)


#: A key is sent to all tasks if it holds more than one of so many rows, so at most this many keys are.
HOT_KEYS = 50_000


def join_by_count(rows: DataFrame, counts: DataFrame, on: str | list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` to a stored table with one row for each ``on``, however unevenly the keys are spread.

    ``count`` bounds (up to a factor that all keys share) how many rows have that key.  The keys with the largest
    shares are broadcast: as the shares add up to one, there are at most HOT_KEYS.  Rows of all other keys are
    exchanged, none of which holds more than a small part of them.
    """
    total = counts.agg(F.sum(F.col(count).cast("double"))).first()[0] or 0.0
    hot = F.col(count) * F.lit(float(HOT_KEYS)) >= total
    return rows.join(F.broadcast(counts.where(hot)), on).unionByName(rows.join(counts.where(~hot), on))
