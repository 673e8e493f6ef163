"""Column functions for stored text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: Column) -> Column:
    """The JSON value that a text holds, as VARIANT; NULL unless it is exactly one.

    Spark's parser stops after the first value, so the text is read as the
    content of an array, where anything that follows shows.
    """
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(inside) == 1, inside[0])


def stripped(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
