"""Row-level shaping of a load source: renaming, filtering and the wide cell form."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import as_text
from cellar.schema import DEFAULT_FAMILY, ROWKEY


def project_rename(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``aliases`` (source name to new name), renamed."""
    missing = [c for c in aliases if c not in df.columns]
    if missing:
        raise ValueError(f"the source has no columns {missing}")
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in aliases.items()])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching ``predicate`` (a Column or a SQL condition); pushed to the scan when possible."""
    return df.where(predicate)


def map_columns(df: DataFrame, key: str = ROWKEY, family: str = DEFAULT_FAMILY) -> DataFrame:
    """The wide form of a load: the key as ``rowkey`` and every other column as
    text named ``family:column``, one row per source row."""
    if key not in df.columns:
        raise ValueError(f"the source has no key column {key!r}")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(
        as_text(F.col(f"`{key}`"), types[key]).alias(ROWKEY),
        *[as_text(F.col(f"`{c}`"), types[c]).alias(f"{family}:{c}") for c in df.columns if c != key],
    )
