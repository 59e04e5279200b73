"""Tokenisers as column expressions (JVM-side; no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Word separators of classic whitespace tokenisation: space, tab, newline, carriage return, form feed.
WHITESPACE_RUN = "[ \t\n\r\f]+"
# Any run of blank characters (the above plus vertical tab).
BLANK_RUN = "[ \t\n\r\f\u000b]+"


def whitespace_words(text: Column) -> Column:
    """Case-preserving words split at runs of ASCII whitespace; empty strings dropped."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda w: w != "")


def lower_words(text: Column) -> Column:
    """Lower-cased words split at runs of blank characters; empty strings dropped."""
    return F.filter(F.split(F.lower(text), BLANK_RUN), lambda w: w != "")


def single_space_words(text: Column) -> Column:
    """Split on every single space; empty strings between, before or after spaces are words."""
    return F.split(text, " ", -1)
