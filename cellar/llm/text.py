"""Column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.session import new_work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Whatever lies between words once A-Z are lower-cased: ASCII other than digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A character of a word, in either case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def filled(text: Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def word_array(text: Column) -> Column:
    """Words of a text, A-Z lower-cased: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(filled(text), UPPER, UPPER.lower()), GAPS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row.

    A column named in a lambda's body may be computed again for each element
    once the optimizer has merged projections; a lambda's argument never is.
    """
    return F.transform(F.array(value), lambda held: body(held))[0]


def runs(values: Column, length: int, body: Callable[[Column], Column]) -> Column:
    """``body`` of every run of ``length`` neighbouring elements, none for shorter arrays."""

    def each(held: Column) -> Column:
        last = F.size(held) - length + 1
        starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: body(F.slice(held, i, length)))

    return let(values, each)


def folded(values: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """One value for each run of ``length`` neighbours, none for shorter arrays.

    Pairs are joined, then pairs of pairs and so on, so a long run costs few
    steps.  Runs may overlap in the last step: equal runs give equal values.
    """

    def joined(held: Column, by: int) -> Column:
        count = F.greatest(F.size(held) - by, F.lit(0))
        return F.zip_with(F.slice(held, 1, count), F.slice(held, by + 1, count), join)

    have = 1
    while have < length:
        by = min(have, length - have)
        values, have = let(values, partial(joined, by=by)), have + by
    return values


def small(df: DataFrame, most: int) -> DataFrame:
    """Mark a table for broadcast if it has ``most`` rows or fewer; else Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= most else df


def saved(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared work folder and read back, so that it is computed once and survives lost executors."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
