"""Decoders for fixed-width weather observation lines, station lists and monthly climate files.

Observation layout (1-based, inclusive): usaf 5-10, wban 11-15, date 16-23, time 24-27,
latitude 29-34 (signed, x1000), elevation 47-51 (signed metres), air temperature 88-92
(sign + four digits, tenths of a degree C, ``+9999`` = missing), quality code 93.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.functions.fixed_width import cut, digits

# Temperatures with these quality codes are trusted.
GOOD_QUALITY_CODES = ["0", "1", "4", "5", "9"]
MISSING_TEMPERATURE = "+9999"
TEMPERATURE_PATTERN = "^[+-][0-9]{4}$"


def temperature_text(line: Column) -> Column:
    return F.substring(line, 88, 5)


def is_well_formed(line: Column) -> Column:
    """Line reaches the quality code and the temperature is a sign plus four digits."""
    return (F.length(line) >= 93) & F.coalesce(temperature_text(line).rlike(TEMPERATURE_PATTERN), F.lit(False))


def is_missing(line: Column) -> Column:
    return F.coalesce(temperature_text(line) == F.lit(MISSING_TEMPERATURE), F.lit(False))


def quality_code(line: Column) -> Column:
    return cut(line, 93, 93)


def is_good_quality(line: Column) -> Column:
    return F.coalesce(quality_code(line).isin(GOOD_QUALITY_CODES), F.lit(False))


def is_valid(line: Column) -> Column:
    """Well formed, not missing and trusted by its quality code."""
    return is_well_formed(line) & ~is_missing(line) & is_good_quality(line)


def station_id(line: Column) -> Column:
    """``usaf-wban`` from characters 5-10 and 11-15."""
    return F.concat(F.substring(line, 5, 6), F.lit("-"), F.substring(line, 11, 5))


def observed_at(line: Column) -> Column:
    """Characters 16-27 as ``yyyyMMddHHmm`` in UTC; null when they do not form a time."""
    return F.try_to_timestamp(F.substring(line, 16, 12), F.lit("yyyyMMddHHmm"))


def year(line: Column) -> Column:
    return F.substring(line, 16, 4).try_cast("int")


def signed_int(text: Column) -> Column:
    return text.try_cast("int")


def decode_observations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add decoded fields to every line; nothing is dropped.

    Adds ``station, year, observed_at, temperature, quality, valid, status`` where status is
    ``malformed``, ``missing``, ``bad_quality`` or null for a valid reading.
    """
    line = F.col(line_col)
    status = (F.when(~is_well_formed(line), F.lit("malformed"))
              .when(is_missing(line), F.lit("missing"))
              .when(~is_good_quality(line), F.lit("bad_quality")))
    return lines.select(
        "*",
        station_id(line).alias("station"),
        year(line).alias("year"),
        observed_at(line).alias("observed_at"),
        F.when(is_well_formed(line), signed_int(temperature_text(line))).alias("temperature"),
        quality_code(line).alias("quality"),
        status.alias("status"),
    )


def valid_readings(lines: DataFrame, line_col: str = "line", extra: dict[str, Column] | None = None) -> DataFrame:
    """Only the valid readings, with station, year, observed_at, temperature and quality.

    The validity predicate is applied first, so the decode runs only on surviving rows.
    """
    line = F.col(line_col)
    cols = [
        station_id(line).alias("station"),
        year(line).alias("year"),
        observed_at(line).alias("observed_at"),
        signed_int(temperature_text(line)).alias("temperature"),
        quality_code(line).alias("quality"),
    ]
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return lines.where(is_valid(line)).select(*cols, line.alias(line_col))


def latitude(line: Column) -> Column:
    """Characters 29-34 as a signed integer, divided by 1000 (degrees)."""
    return F.substring(line, 29, 6).try_cast("int") / F.lit(1000.0)


def elevation(line: Column) -> Column:
    """Characters 47-51 as a signed integer (metres)."""
    return F.substring(line, 47, 5).try_cast("int")


# ---- station list ----------------------------------------------------------------------------

def station_line_ok(line: Column) -> Column:
    """At least 42 characters, and usaf (1-6) and wban (8-12) all digits."""
    return (F.length(line) >= 42) & digits(F.substring(line, 1, 6), 6) & digits(F.substring(line, 8, 5), 5)


def decode_stations(lines: DataFrame, line_col: str = "line", strip_leading: bool = True) -> DataFrame:
    """Distinct ``(station, name)`` pairs from a fixed-width station list.

    ``strip_leading`` trims both ends of the name; otherwise only trailing spaces go.
    """
    line = F.col(line_col)
    raw_name = F.substring(line, 14, 29)
    name = F.trim(raw_name) if strip_leading else F.rtrim(raw_name)
    return (lines.where(station_line_ok(line))
            .select(F.concat(F.substring(line, 1, 6), F.lit("-"), F.substring(line, 8, 5)).alias("station"),
                    name.alias("name"))
            .distinct())


# ---- monthly climate files -------------------------------------------------------------------

def climate_year_ok(line: Column) -> Column:
    return digits(F.substring(line, 4, 4), 4)


def climate_max_tenths(line: Column) -> Column:
    """Characters 14-18, trimmed, as a decimal number times ten; null if it does not parse."""
    text = F.trim(F.substring(line, 14, 5))
    number = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("decimal(12,2)"))
    return F.round(number * 10).cast("int")
