"""Parsers for listening-log lines and combined-format web server log lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LISTEN_FIELDS = ["user_id", "track_id", "scrobbles", "radio", "skips"]

# Combined log format prefix: ip, identd, user, [time +hhmm], "request", status, bytes, "referrer" "agent".
ACCESS_PATTERN = (r'^([0-9.]+) (\S+) (\S+) \[([^\]]*?[+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) '
                  r'"(.*?)" "(.*?)"')
ACCESS_GROUPS = {"ip": 1, "identd": 2, "user": 3, "time": 4, "request": 5, "status": 6, "bytes": 7,
                 "referrer": 8, "agent": 9}
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def listen_fields(line: Column) -> Column:
    """Fields of a listening line after trimming blank characters and splitting on space runs."""
    trimmed = F.regexp_replace(line, "^[ \t\n\r\f\u000b]+|[ \t\n\r\f\u000b]+$", "")
    return F.split(trimmed, " +")


def listen_valid(fields: Column) -> Column:
    """Exactly five fields, all non-negative decimal integers that fit a long."""
    return (F.size(fields) == 5) & F.forall(fields, lambda f: f.rlike("^[0-9]+$") & f.try_cast("long").isNotNull())


def access_parsed(line: Column) -> Column:
    return F.coalesce(line.rlike(ACCESS_PATTERN), F.lit(False))


def access_field(line: Column, name: str) -> Column:
    return F.when(access_parsed(line), F.regexp_extract(line, ACCESS_PATTERN, ACCESS_GROUPS[name]))


def access_time(line: Column) -> Column:
    return F.try_to_timestamp(access_field(line, "time"), F.lit(ACCESS_TIME_FORMAT))
