"""Cutting fixed-width text by 1-based inclusive character positions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def cut(line: Column, first: int, last: int) -> Column:
    """Characters first..last (1-based, inclusive); null when the line is shorter than ``last``."""
    return F.when(F.length(line) >= last, F.substring(line, first, last - first + 1))


def cut_partial(line: Column, first: int, last: int) -> Column:
    """Characters first..last, or whatever part of them the line holds."""
    return F.substring(line, first, last - first + 1)


def digits(text: Column, n: int | None = None) -> Column:
    """True when the text is ASCII decimal digits (exactly ``n`` of them if given)."""
    pattern = f"^[0-9]{{{n}}}$" if n else "^[0-9]+$"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def parse_ranges(spec: str) -> list[tuple[int, int]]:
    """``"16-19,88-92"`` -> ``[(16, 19), (88, 92)]``; a single number is a one-character range."""
    out = []
    for part in spec.split(","):
        part = part.strip()
        if "-" in part:
            a, b = part.split("-", 1)
            out.append((int(a), int(b)))
        else:
            out.append((int(part), int(part)))
    return out
