"""The six pipeline steps as DataFrame functions, plus a skew-aware join."""

from stepwise.operators.steps import (
    STEP_FIELDS,
    filter_rows,
    join_tables,
    map_column,
    merge_tables,
    reduce_groups,
    select_columns,
)

__all__ = [
    "STEP_FIELDS",
    "filter_rows",
    "join_tables",
    "map_column",
    "merge_tables",
    "reduce_groups",
    "select_columns",
]
