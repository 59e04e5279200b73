"""Decoding of JSON market-rate payloads ``{"type": market, "value": rate}``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The markets a rate may belong to (exact case).
MARKETS = ["africa", "asia", "europe", "north_america", "oceania", "south_america"]
NUMERIC_VARIANT_TYPES = ("BIGINT", "DOUBLE", "DECIMAL", "FLOAT", "INT", "SMALLINT", "TINYINT")


def market_fields(value: Column) -> tuple[Column, Column, Column]:
    """(market, rate, good) from a payload; ``good`` is false for corrupt JSON, a non-object,
    a non-string type, an unknown market or a non-numeric value."""
    v = F.try_parse_json(value)
    type_v = F.try_variant_get(v, "$.type", "variant")
    rate_v = F.try_variant_get(v, "$.value", "variant")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    type_is_string = F.coalesce(F.schema_of_variant(type_v) == "STRING", F.lit(False))
    rate_schema = F.schema_of_variant(rate_v)
    rate_is_number = F.coalesce(
        F.regexp_like(rate_schema, F.lit(r"^(BIGINT|DOUBLE|FLOAT|INT|SMALLINT|TINYINT|DECIMAL.*)$")), F.lit(False))
    market = F.try_variant_get(v, "$.type", "string")
    rate = F.try_variant_get(v, "$.value", "double")
    good = is_object & type_is_string & rate_is_number & F.coalesce(market.isin(MARKETS), F.lit(False))
    return market, rate, good
