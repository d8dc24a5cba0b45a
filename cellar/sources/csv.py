"""Comma-separated sources.

Two forms are supported:

* :func:`csv_source` and :func:`csv_files` read CSV files with a header each,
  every column a string, through Spark's own CSV reader.
* :func:`parse_csv_lines` parses exports that arrive as a table of lines
  ``(file_name, line_no, line)``.  Each file's header (line 1) names its
  columns, so files may order their columns differently.  Malformed lines are
  not dropped silently: they come back as a quarantine DataFrame with the
  reason.  Parsing is done with JVM regular expressions, so it stays inside
  whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from collections.abc import Sequence
from csv import reader
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One CSV field: everything up to a comma outside quotes.  Possessive quantifiers
# keep the Java regex engine from backtracking (and from deep recursion on long fields).
_FIELD = '(?:[^",]++|"[^"]*+")*+'
# A field that is quoted as a whole, with "" as an escaped quote.
_QUOTED = '^"(?:[^"]++|"")*+"\\z'
_NEXT_FIELD = f",({_FIELD})"
_QUOTED_SPAN = '"[^"]*+"'


def csv_source(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """The good rows of :func:`csv_files`: CSV files with a header, every column a string."""
    return csv_files(spark, path, sep, multi_line).rows


def csv_files(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> "ParsedCsv":
    """CSV files with a header each, and the records that do not fit it.

    A file's own header names its fields, so files may order their columns
    differently or lack some, which are null then.  ``bad_lines`` has
    ``file_name``, ``record`` (its text), ``values`` (as far as they could be
    split) and ``reason``: ``field_count`` for records with more or fewer
    fields than the header, which an unclosed quote makes too, or
    ``repeated_column`` for all records of a file whose header names a column
    twice.  Quoted fields may hold line breaks, so each file is read by one
    task; with ``multi_line=False`` a line break always ends a record, and
    large files are split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"),
        "value",
    )
    # One row per file; files of one layout are read together.
    first = lines.where("value != ''").groupBy("file").agg(F.min_by("value", "at").alias("header")).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    rows, bad = [], []
    for header, names in sorted((r["header"], r["files"]) for r in first):
        columns = next(reader([header.removeprefix("\ufeff")], delimiter=sep), [])
        fields = [f"c{i}" for i in range(len(columns))]
        records = (
            spark.read.schema(", ".join(f"{c} string" for c in [*fields, "_record"]))
            .options(header=True, sep=sep, quote='"', escape='"', multiLine=multi_line, mode="PERMISSIVE", columnNameOfCorruptRecord="_record", columnPruning=False)
            .csv(path)
            .select("*", F.col("_metadata.file_path").alias("file"))
            .where(F.col("file").isin(names))
        )
        repeated = len(set(columns)) < len(columns)
        # Spark refuses queries that need no field besides the record, such as a count.
        some_field = F.coalesce(F.length(fields[0]), F.lit(0)) >= 0
        fits = F.col("_record").isNull() & F.lit(not repeated) & some_field
        rows += [] if repeated else [records.where(fits).select(*[F.col(c).alias(name) for c, name in zip(fields, columns, strict=True)])]
        bad.append(
            records.where(~fits).select(
                F.element_at(F.split("file", "/"), -1).alias("file_name"),
                F.coalesce("_record", F.array_join(F.array(*fields), sep, "")).alias("record"),
                F.array(*fields).alias("values"),
                F.lit("repeated_column" if repeated else "field_count").alias("reason"),
            )
        )
    return ParsedCsv(
        rows=reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows) if rows else spark.createDataFrame([], "struct<>"),
        bad_lines=reduce(DataFrame.union, bad) if bad else spark.createDataFrame([], "file_name string, record string, values array<string>, reason string"),
    )


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\\r\\z", "")


def _raw_fields(text: Column) -> Column:
    """Fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_NEXT_FIELD), 1)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.nullif(F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field), F.lit(""))


def _field_values(text: Column) -> Column:
    return F.transform(_raw_fields(text), _unquote)


@dataclass
class ParsedCsv:
    """Rows of the lines that parse, and the lines that do not."""

    rows: DataFrame
    bad_lines: DataFrame


def parse_csv_lines(lines: DataFrame, columns: Sequence[str]) -> ParsedCsv:
    """Parse CSV exports stored one line per row; see :func:`parse_lines_table`."""
    return split_parsed(parse_lines_table(lines, columns), columns)


def parse_lines_table(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV exports stored one line per row, one output row per data line.

    ``lines`` has ``file_name``, ``line_no`` (from 1) and ``line``.  Line 1 of a
    file is its header; a leading byte-order mark is removed.  A trailing
    carriage return is dropped and empty lines are skipped.  Fields split at
    commas outside double quotes; a quoted field loses its quotes and ``""``
    becomes ``"``; line breaks inside quotes stay.  Quotes inside an unquoted
    field stay as written.  An empty field is null, quoted or not.

    Columns: ``file_name``, ``line_no``, ``reason`` (null for a good line, else
    ``unclosed_quote`` or ``field_count``, which all lines of a file without a
    header have), ``fields`` (the
    field count of a bad line, null for an unclosed quote) and one string
    column per name in ``columns``, taken from the field under that header
    name (null on bad lines).
    """
    text = _strip_cr(F.col("line"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        _field_values(F.regexp_replace(text, "^\\x{FEFF}", "")).alias("_header"),
    )
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", text.alias("_text")).where(
        F.col("_text") != ""
    )
    quotes = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    n_fields = F.size(F.split(F.regexp_replace("_text", _QUOTED_SPAN, ""), ",", -1))
    joined = data.join(headers, "file_name", "left").select(
        "file_name",
        "line_no",
        "_text",
        "_header",
        (quotes % 2 == 1).alias("_unclosed"),
        n_fields.alias("_fields"),
    )
    good = ~F.col("_unclosed") & F.col("_header").isNotNull() & F.coalesce(F.col("_fields") == F.size("_header"), F.lit(False))
    values = F.when(good, _field_values(F.col("_text")))
    reason = (
        F.when(good, F.lit(None).cast("string"))
        .when(F.col("_unclosed"), F.lit("unclosed_quote"))
        .otherwise(F.lit("field_count"))
    )
    parsed = joined.select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        F.when(~good & ~F.col("_unclosed"), F.col("_fields")).cast("int").alias("fields"),
        *[F.get(values, (F.array_position("_header", name) - 1).cast("int")).alias(name) for name in columns],
    )
    return parsed


def split_parsed(parsed: DataFrame, columns: Sequence[str]) -> ParsedCsv:
    """Good rows and bad lines of a parse (``reason`` is null on good lines)."""
    ok = F.col("reason").isNull()
    return ParsedCsv(
        rows=parsed.where(ok).select("file_name", "line_no", *columns),
        bad_lines=parsed.where(~ok).select("file_name", "line_no", "reason", "fields"),
    )


def land_csv_lines(lines: DataFrame, columns: Sequence[str], path: str) -> ParsedCsv:
    """Parse the exports once and land the result at ``path``.

    Good rows and bad lines are written by one job into one dataset, split into
    ``status=ok`` and ``status=bad`` folders, so the regular-expression work is
    done once however often the two sides are read afterwards; each side is
    then read back with partition pruning.
    """
    parsed = parse_lines_table(lines, columns)
    parsed.withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("bad"))).write.mode(
        "errorifexists"
    ).partitionBy("status").parquet(path)
    schema = parsed.schema.add("status", "string")
    landed = lines.sparkSession.read.schema(schema).parquet(path)
    return ParsedCsv(
        rows=landed.where(F.col("status") == "ok").select("file_name", "line_no", *columns),
        bad_lines=landed.where(F.col("status") == "bad").select("file_name", "line_no", "reason", "fields"),
    )
