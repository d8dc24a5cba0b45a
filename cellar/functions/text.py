"""Rendering values as the text a cell stores, and cells as bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(column: Column, data_type: T.DataType) -> Column:
    """Text of a value of ``data_type``; null stays null.

    Spark's string cast already gives the cell text for numbers, booleans,
    dates, decimals (with their scale), timestamps (fraction without trailing
    zeros), arrays, maps and structs.  Binary is the exception: its cast would
    reinterpret the bytes, so it is rendered as standard base64 with the line
    breaks that ``base64`` inserts every 76 characters removed.
    """
    if isinstance(data_type, T.StringType):
        return column
    if isinstance(data_type, T.BinaryType):
        return F.regexp_replace(F.base64(column), "[\\r\\n]", "")
    return column.cast("string")


def stringify_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every column of ``df`` as text under its own name, except those in ``keep``."""
    return df.select(
        [
            F.col(f"`{f.name}`") if f.name in keep else as_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )


def utf8_bytes(column: Column) -> Column:
    """The UTF-8 bytes of a string column."""
    return F.encode(column, "UTF-8")
