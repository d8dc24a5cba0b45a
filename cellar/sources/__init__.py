"""Load sources: SQL, Parquet tables, CSV files and CSV line exports, the feed extract."""

from cellar.sources.csv import ParsedCsv, csv_files, csv_source, land_csv_lines, parse_csv_lines, parse_lines_table
from cellar.sources.feed import segment_extract, with_composite_key
from cellar.sources.tables import read_table, register_tables, sql_source

__all__ = [
    "ParsedCsv",
    "csv_files",
    "csv_source",
    "land_csv_lines",
    "parse_csv_lines",
    "parse_lines_table",
    "read_table",
    "register_tables",
    "segment_extract",
    "sql_source",
    "with_composite_key",
]
