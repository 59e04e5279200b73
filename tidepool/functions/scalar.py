"""Scalar column functions: strings, code points, lenient casts, dates, math, complex values, keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MAX_LONG = 9223372036854775807


def strip(col: Column, chars: str | None = None) -> Column:
    """Trim whitespace (or the given characters) from both ends; null in, null out."""
    if chars is None:
        return F.regexp_replace(col, r"^\s+|\s+$", "")
    import re
    cls = "[" + re.escape(chars) + "]"
    return F.regexp_replace(col, f"^{cls}+|{cls}+$", "")


def byte_length(col: Column) -> Column:
    """Length in UTF-8 bytes (``length`` counts code points)."""
    return F.octet_length(col)


def code_points(col: Column) -> Column:
    """The Unicode code points of a string, as integers."""
    return F.transform(F.split(col, ""), lambda c: F.ascii(c))


def byte_position(col: Column, sub: str) -> Column:
    """0-based UTF-8 byte offset of the first occurrence of ``sub``; -1 when absent."""
    pos = F.instr(col, sub)
    return F.when(pos == 0, F.lit(-1)).otherwise(F.octet_length(F.substring(col, 1, pos - 1)))


def lenient_cast(col: Column, to: str) -> Column:
    """Cast that gives null for text that does not parse (booleans and timestamps cast to numbers too)."""
    return col.try_cast(to)


def parse_compact_time(col: Column) -> Column:
    """``yyyyMMddHHmm`` in UTC as a timestamp (null when invalid)."""
    return F.try_to_timestamp(col, F.lit("yyyyMMddHHmm"))


def parse_iso_time(col: Column) -> Column:
    return F.try_to_timestamp(col)


def epoch_millis(col: Column) -> Column:
    return F.unix_millis(col)


def from_epoch_millis(col: Column) -> Column:
    return F.timestamp_millis(col)


def time_path(col: Column, pattern: str = "yyyy/MM/dd") -> Column:
    """A timestamp formatted as a folder path, e.g. ``2026/03/02``."""
    return F.date_format(col, pattern)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, t: acc + t)


def time_series_key(entity: Column, ts: Column, width: int = 12) -> Column:
    """Row key: the entity padded to ``width`` characters, then 19 digits of (2^63 - 1 - epoch millis).

    Newer rows sort first within an entity.  Decimal arithmetic keeps times before 1970 exact.
    """
    rev = F.lit(MAX_LONG).cast("decimal(20,0)") - F.unix_millis(ts).cast("decimal(20,0)")
    return F.concat(F.rpad(entity, width, " "), F.lpad(rev.cast("string"), 19, "0"))


def time_series_key_parts(key: Column, width: int = 12) -> tuple[Column, Column]:
    """Inverse of :func:`time_series_key`: (entity, timestamp)."""
    entity = F.rtrim(F.substring(key, 1, width))
    millis = F.lit(MAX_LONG).cast("decimal(20,0)") - F.substring(key, width + 1, 19).cast("decimal(20,0)")
    return entity, F.timestamp_millis(millis.cast("long"))


def json_to_record(col: Column, schema: str) -> Column:
    return F.from_json(col, schema)


def record_to_json(col: Column) -> Column:
    return F.to_json(col)


def union_value(tag: Column, *alternatives: Column) -> Column:
    """A tagged union as ``struct<tag, field0, field1, ...>``: only the tagged field is set."""
    return F.struct(tag.alias("tag"), *[F.when(tag == i, a).alias(f"field{i}") for i, a in enumerate(alternatives)])


def union_get(u: Column, n: int) -> Column:
    """The value of a tagged union whatever its tag (cast to string when alternatives differ)."""
    return F.coalesce(*[u[f"field{i}"].cast("string") for i in range(n)])
