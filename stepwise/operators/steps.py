"""The six step types of a pipeline, each one DataFrame call.

Every function takes DataFrames and plain arguments and returns a DataFrame,
so they compose with ``df.transform``.  Expressions are Spark SQL strings and
go to ``F.expr`` unchanged: the whole Spark SQL function library is available
and Catalyst sees ordinary expressions it can fold, push down and codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields each step type takes: (required, optional).  ``enabled`` exists only
# on the one-input steps; a disabled step passes its input through.
STEP_FIELDS: dict[str, tuple[frozenset[str], frozenset[str]]] = {
    "Select": (frozenset({"input", "columns", "output"}), frozenset({"operation", "enabled"})),
    "Filter": (frozenset({"input", "condition", "output"}), frozenset({"operation", "enabled"})),
    "Map": (
        frozenset({"input", "new_column", "expression", "output"}),
        frozenset({"operation", "enabled"}),
    ),
    "Reduce": (
        frozenset({"input", "group_by", "aggregation", "output"}),
        frozenset({"operation", "enabled"}),
    ),
    "Join": (frozenset({"left", "right", "on", "how", "output"}), frozenset({"operation"})),
    "Merge": (frozenset({"left", "right", "output"}), frozenset({"operation"})),
}


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and reorder columns by name (``*``, ``s.field`` and ``s.*`` expand)."""
    return df.select(*columns)


def filter_rows(df: DataFrame, condition: str) -> DataFrame:
    """Keep rows whose SQL predicate is true; false and NULL rows are dropped."""
    return df.where(F.expr(condition))


def map_column(df: DataFrame, new_column: str, expression: str) -> DataFrame:
    """Add a computed column, or replace an existing one in its position."""
    return df.withColumn(new_column, F.expr(expression))


def reduce_groups(
    df: DataFrame, group_by: Sequence[str], aggregation: Mapping[str, str]
) -> DataFrame:
    """Group by key columns and compute named aggregates, in mapping order.

    An empty key list gives one row for the whole table, even an empty one.
    Spark splits algebraic aggregates into partial and final halves, so a hot
    key is combined on the map side before the shuffle.
    """
    if not aggregation:
        raise ValueError("Reduce needs at least one aggregation")
    aggs = [F.expr(sql).alias(alias) for alias, sql in aggregation.items()]
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)


def join_tables(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
    """Equi-join on one column present on both sides (SQL ``USING``).

    The key comes out once and first; ``how`` is any Spark join type.  Spark
    picks the strategy: with adaptive execution a side whose measured size is
    under the broadcast threshold is broadcast, otherwise both sides shuffle
    and skewed partitions are split at run time.
    """
    return left.join(right, on=on, how=how)


def merge_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """``UNION ALL`` matching columns by name; left column order, repeats kept."""
    return left.unionByName(right)
