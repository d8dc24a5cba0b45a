"""Row key expressions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(parts: Sequence[Column | str], sep: str = "|") -> Column:
    """Parts joined by ``sep``, exactly as stored.

    ``concat`` (not ``concat_ws``) so that a single null part makes the whole
    key null instead of silently dropping the part; nothing is trimmed or
    escaped.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(F.col(p) if isinstance(p, str) else p)
    return F.concat(*cols)


def separator_count(key: Column, sep: str = "|") -> Column:
    """How many times ``sep`` occurs in ``key``."""
    return (F.length(key) - F.length(F.replace(key, F.lit(sep), F.lit("")))).cast("int")


def first_null_name(names: Sequence[str]) -> Column:
    """The name of the first column in ``names`` that is null, else null."""
    return F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names])


def clean_feed_key(key: Column) -> Column:
    """One spelling for all spellings of a feed key, ``origin|document|operator|contract``.

    Spaces around origin, operator and contract go, the origin's a-z become
    A-Z, and the document loses its ``.``, ``-``, ``/`` and spaces.  Keys of any
    other number of parts stay as they are.  A clean key does not change.
    """
    parts = F.split(key, "\\|", -1)
    origin, document, operator, contract = (F.get(parts, F.lit(i)) for i in range(4))
    upper = F.translate(F.trim(origin), string.ascii_lowercase, string.ascii_uppercase)
    joined = F.concat_ws("|", upper, clean_document(document), F.trim(operator), F.trim(contract))
    return F.when(F.size(parts) == 4, joined).otherwise(key)


def clean_document(document: Column) -> Column:
    """A customer document without punctuation and spaces; leading zeros stay."""
    return F.translate(document, ".-/ ", "")
