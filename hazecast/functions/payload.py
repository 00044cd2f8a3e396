"""Strict parsing of JSON payloads under a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _listed(payload: Column) -> Column:
    """The payload inside an array, so that text after it is no longer overlooked."""
    return F.concat(F.lit("["), payload, F.lit("]"))


def parse_object(payload: Column, schema: str) -> Column:
    """The payload as a struct if it is exactly one JSON object, else NULL.

    Of a repeated key the last value counts. A value of another type than declared is NULL.
    """
    parsed = F.from_json(_listed(payload), f"array<struct<{schema}>>", STRICT)
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def is_json(payload: Column) -> Column:
    """True if the payload is exactly one JSON value of any type."""
    values = F.try_variant_get(F.try_parse_json(_listed(payload)), "$", "array<variant>")
    return F.coalesce(F.size(values) == 1, F.lit(False))
