"""Decoding of ``"x y"`` point messages; shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _number(field: Column) -> Column:
    text = F.regexp_replace(field, r"^\s+|\s+$", "")
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(1.7976931348623157e308), value)


def point_columns(text: Column) -> tuple[Column, Column]:
    """``(x, y)`` from the first two fields of a text split at each single space.

    A missing, empty or non-numeric field gives null; later fields are ignored.
    """
    fields = F.split(text, " ")
    return _number(F.get(fields, 0)), _number(F.get(fields, 1))


def parse_points(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``x, y`` decoded from a text or binary (UTF-8) message column."""
    x, y = point_columns(F.col(col).cast("string"))
    return df.select(*keep, x.alias("x"), y.alias("y"))
