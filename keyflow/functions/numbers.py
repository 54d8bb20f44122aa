"""Strict conversions of text fields to numbers.

Hand-parsed input must not fail a whole job on one bad field, and Spark's ANSI casts
raise on bad text, so these expressions yield null instead. An integer is an optional
sign followed by decimal digits that fits the target type; anything else (``1.2k``,
``-``, ``seventeen``, an empty field) is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optionally signed run of decimal digits; false for null."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def parse_int(text: Column, type_name: str = "int") -> Column:
    """``text`` as an integer of ``type_name`` (int or bigint), or null when it is not one.

    Out-of-range values are null too, so a valid result always round-trips.
    """
    return F.when(is_integer_text(text), text.try_cast(type_name))
