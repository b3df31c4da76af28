"""Splitting delimited lines and strict integer parsing, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INT_SHAPE = r"^[+-]?[0-9]+\z"


def split_fields(line: Column, separator_regex: str) -> Column:
    """Split at each match of ``separator_regex`` and drop trailing empty fields.

    Spark's ``split`` keeps trailing empty strings; removing the trailing separators first
    gives the usual line-splitting result, so ``'a b  '`` yields ``['a', 'b']`` while inner
    and leading empty fields stay.
    """
    trimmed = F.regexp_replace(line, f"(?:{separator_regex})+\\z", "")
    return F.split(trimmed, separator_regex)


def strict_int(text: Column) -> Column:
    """An int from an optional sign and ASCII digits within 32-bit range; otherwise null."""
    return F.when(text.rlike(STRICT_INT_SHAPE), text.try_cast("int"))
