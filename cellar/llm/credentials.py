"""Find secrets in texts, and credentials that only their parts together give away.

Clear secrets have a form of their own.  A weak candidate, any long token that
mixes letters and digits, is only reported if the parts that make it usable
stand near it: an access identifier, or a login name and an endpoint.  An address
may hold a candidate in its query, and one with a login and a password is a
complete credential by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.text import filled

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "login", "endpoint", "weak")
SPANS = "array<struct<start:int, rank:int, kind:string, end:int>>"

# Letters match in either case in ASCII only.
ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LOGIN = re.compile(r"""(?ai)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{2,}""")
ENDPOINT = re.compile(r"""(?ai)\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]{3,}|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.:-]{3,})""")
# A run that an equals sign and a value follow is a name.
WEAK = re.compile(r"(?a)(?<![\w+/-])[\w+/-]{16,}={0,2}(?![\w+/=-])")
# Inside an address: login and password before the host, and a long value of the query.
USERINFO = re.compile(r"""://([^\s/@:"'<>]+):([^\s/@"'<>]{3,})@""")
QUERY_VALUE = re.compile(r"(?a)[?&][\w.%-]+=([\w%+/-]{16,}={0,2})")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
#: Characters between the parts of one credential at most.
SCOPE = 300


def clear_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank of the kind, kind, end) of secrets that need no other part."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    for rank, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), rank, KINDS[rank], m.end()) for m in pattern.finditer(text)]
    return found


def _near(starts: np.ndarray, ends: np.ndarray, others: list[tuple[int, int]], scope: int) -> tuple[np.ndarray, np.ndarray]:
    """For each span the index range (first, past the last) of the parts of ``others`` (sorted) within ``scope`` characters."""
    first, last = np.array(others, np.int64).reshape(-1, 2).T
    # Parts of one kind do not overlap, so their ends are sorted too.
    return np.searchsorted(last, starts - scope), np.searchsorted(first, ends + scope, side="right")


def _covered(others: list[tuple[int, int]], low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """The parts that lie in any of the index ranges, each once."""
    size = len(others) + 1
    open_ranges = np.cumsum(np.bincount(low, minlength=size) - np.bincount(high, minlength=size))
    return [others[i] for i in np.flatnonzero(open_ranges)]


def linked_secrets(text: str, clear: list[tuple[int, int, str, int]], scope: int = SCOPE) -> list[tuple[int, int, str, int]]:
    """Weak candidates with all logins and endpoints near them.

    Parts are joined on the distance between their spans, by search in sorted
    positions, so that the work does not grow with the square of their number.
    """
    logins = [m.span() for m in LOGIN.finditer(text)]
    keys = sorted((a, b) for a, _, kind, b in clear if kind == "access")
    complete = list(USERINFO.finditer(text))
    if not logins and not keys and not complete:
        return []
    places = [m.span() for m in ENDPOINT.finditer(text)]
    found = {(x[0], rank, KINDS[rank], x[1]) for m in complete for rank, x in ((3, m.span(1)), (5, m.span(2)))}
    if complete:
        inside = np.searchsorted([a for a, _ in places], [m.start() for m in complete], side="right") - 1
        found |= {(places[i][0], 4, "endpoint", places[i][1]) for i in inside.tolist() if i >= 0}
    taken = sorted([(a, b) for a, _, _, b in clear] + logins + places)
    weak = [m.span() for m in WEAK.finditer(text) if DIGIT.search(m[0]) and LETTER.search(m[0])]
    if weak and taken:
        latest = np.maximum.accumulate(np.array([b for _, b in taken]))
        before = np.searchsorted([a for a, _ in taken], [b for _, b in weak]) - 1
        weak = [w for w, i in zip(weak, before, strict=True) if i < 0 or latest[i] <= w[0]]
    clear_spans = {(a, b) for a, _, _, b in clear}
    weak += [m.span(1) for m in QUERY_VALUE.finditer(text) if DIGIT.search(m[1]) and LETTER.search(m[1]) and m.span(1) not in clear_spans]
    if not weak or not (logins or keys):
        return sorted(found)
    weak = sorted(set(weak))
    starts, ends = np.array(weak).T
    near = [_near(starts, ends, x, scope) for x in (keys, logins, places)]
    key, login, place = (low < high for low, high in near)
    usable = key | (login & place)
    found |= {(a, 5, "weak", b) for (a, b), use in zip(weak, usable, strict=True) if use}
    for rank, parts, (low, high) in ((3, logins, near[1]), (4, places, near[2])):
        found |= {(a, rank, KINDS[rank], b) for a, b in _covered(parts, low[usable], high[usable])}
    return sorted(found)


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        found = []
        for text in batch:
            clear = clear_secrets(text)
            found.append([dict(zip(("start", "rank", "kind", "end"), x, strict=True)) for x in sorted(clear + linked_secrets(text, clear))])
        yield pd.Series(found)


def secret_spans(text: Column) -> Column:
    """All secrets of a whole text as an array of (start, rank, kind, end), sorted.

    Positions count code points from 0, ends are exclusive.  Null counts as empty.
    """
    return F.pandas_udf(_spans, SPANS)(filled(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets of all documents, as counts, as a digest to compare runs by, and as positions."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s.kind)
    count = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter("found", lambda s: s["rank"] < 3)
    return found.select("doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
