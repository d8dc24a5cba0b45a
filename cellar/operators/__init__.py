"""DataFrame-to-DataFrame operators, built from Spark built-in expressions only."""

from cellar.operators.cells import (
    apply_null_policy,
    cell_version_history,
    cells_to_rows,
    current_cells,
    encode_cells,
    key_prefix,
    key_range,
    rows_changed_since,
    rows_to_cells,
    scan_time_range,
    snapshot_as_of,
)
from cellar.operators.compare import change_set, new_keys, reconcile, stale_keys
from cellar.operators.keys import (
    ambiguous_row_keys,
    check_row_keys,
    composite_row_key,
    dedup_by_row_key,
    duplicate_key_report,
    preview_rows,
    profile_columns,
    quarantine_bad_keys,
    source_row_count,
)
from cellar.operators.ranges import (
    assign_key_ranges,
    choose_split_points,
    range_id_column,
    repartition_sorted,
    rows_per_key_range,
)
from cellar.operators.modes import load_append, load_purge, load_truncate
from cellar.operators.reports import (
    blank_rows,
    date_stamps,
    hot_row_keys,
    hot_values,
    load_churn,
    qualifier_coverage,
    with_date_stamps,
)
from cellar.operators.retention import expired_row_keys, purge_dry_run, purge_expired_rows
from cellar.operators.rows import filter_rows, map_columns, project_rename

__all__ = [
    "ambiguous_row_keys",
    "apply_null_policy",
    "assign_key_ranges",
    "blank_rows",
    "cell_version_history",
    "cells_to_rows",
    "change_set",
    "check_row_keys",
    "composite_row_key",
    "choose_split_points",
    "current_cells",
    "date_stamps",
    "dedup_by_row_key",
    "duplicate_key_report",
    "encode_cells",
    "expired_row_keys",
    "hot_row_keys",
    "hot_values",
    "key_prefix",
    "key_range",
    "filter_rows",
    "load_append",
    "load_churn",
    "load_purge",
    "load_truncate",
    "map_columns",
    "new_keys",
    "project_rename",
    "preview_rows",
    "profile_columns",
    "purge_dry_run",
    "purge_expired_rows",
    "qualifier_coverage",
    "quarantine_bad_keys",
    "range_id_column",
    "reconcile",
    "repartition_sorted",
    "rows_changed_since",
    "rows_per_key_range",
    "rows_to_cells",
    "scan_time_range",
    "snapshot_as_of",
    "source_row_count",
    "stale_keys",
    "with_date_stamps",
]
