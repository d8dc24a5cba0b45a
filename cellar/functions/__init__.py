"""Column expressions used by the operators; all are Spark built-ins."""

from cellar.functions.keys import composite_key, first_null_name, separator_count
from cellar.functions.text import as_text, stringify_columns, utf8_bytes
from cellar.functions.time import day_stamp, month_stamp, reference_day, retention_cutoff

__all__ = [
    "as_text",
    "composite_key",
    "day_stamp",
    "first_null_name",
    "month_stamp",
    "reference_day",
    "retention_cutoff",
    "separator_count",
    "stringify_columns",
    "utf8_bytes",
]
