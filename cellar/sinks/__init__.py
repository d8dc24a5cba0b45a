"""Sinks: sorted, range-partitioned cell files and the cell table built on them."""

from cellar.sinks.table import CellTable, read_sorted_cells, write_sorted_cells

__all__ = ["CellTable", "read_sorted_cells", "write_sorted_cells"]
