"""Select one row per key from duplicate or versioned records.

Each task reduces its rows before the shuffle, so a key with many versions or duplicates is
shuffled once per task. Values are selected column by column, which lets Spark prune unused
columns; rows that tie on the ordering must therefore be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _select_row_per_key(
    agg_func: str,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    order_expr = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_cols = [column for column in df.columns if column not in key]
    agg_exprs = [
        F.expr(f"{agg_func}({column}, {order_expr}) AS {column}")
        for column in value_cols
    ]
    return df.groupBy(*key).agg(*agg_exprs, *extra_aggs)


def get_earliest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any per-key ``extra_aggs``."""
    return _select_row_per_key("min_by", df, key, order_by, *extra_aggs)


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus any per-key ``extra_aggs``."""
    return _select_row_per_key("max_by", df, key, order_by, *extra_aggs)


def get_latest_rows_by_sort(
    df: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Return the latest row per key by sorting, so Catalyst does not infer a unique key.

    Equivalent to ``get_latest_rows`` with one ordering column. That function shuffles a copy of
    ``order_by`` with every value, which nearly doubles the size of a wide row.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(order_by)))
    value_exprs = [
        f"if({order_by} IS NULL, NULL, {column}) AS {column}"
        for column in df.drop(*key).columns
    ]
    return (
        df.withColumn("_age", row_number)
        .where("_age = 1")
        .selectExpr(*key, *value_exprs)
    )


def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, as a sort-based alternative to ``dropDuplicates``.

    When nearly every key is unique, sorting is much cheaper than building a hash table of all
    rows. If a shuffle is needed, Spark first applies the per-key limit within each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return df.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")
