"""Distributed running totals and ranks for datasets too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import ratio
from starloom.operators.joins import lookup
from starloom.session import materialize


def with_preceding_total(
    df: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of ``weight`` within each ``by`` group, excluding the current row.

    ``order_by`` must be unique within a group. A plain window would send a whole group to one
    task. Instead, rows are range-partitioned and summed per partition, and only one total per
    partition and group is accumulated across partitions. Range boundaries come from sampling, so
    the partitions are checkpointed: both passes must see the same ones, even after a task retry.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    partition_cols = [*by, "_range"]
    offset_window = Window.partitionBy(*by).orderBy("_range")
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *partition_cols,
            (F.sum("_weight").over(offset_window) - F.col("_weight")).alias("_offset"),
        )
    )
    running_total = F.sum("_weight").over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    local_totals = partitioned.withColumn(output_col, running_total - F.col("_weight"))
    return (
        lookup(local_totals, offsets, partition_cols, "inner", null_safe=True)
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_range", "_weight", "_offset")
    )


def with_rank(
    df: DataFrame, measure: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by descending ``measure`` within its ``by`` group.

    Ties share a rank and leave gaps, as in SQL ``RANK``. A null measure gets a null rank. Only
    distinct values are ranked, so frequent values add no ranking cost. ``df`` is read twice:
    materialize it if it is expensive to compute.
    """
    join_keys = [*by, measure]
    value_counts = df.where(F.col(measure).isNotNull()).groupBy(*join_keys).count()
    higher_counts = with_preceding_total(
        value_counts, [F.desc(measure)], F.col("count"), output_col, by
    )
    return lookup(
        df,
        higher_counts.select(*join_keys, (F.col(output_col) + 1).alias(output_col)),
        join_keys,
        null_safe=True,
    )


def with_share(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add each row's share of the total ``measure``. ``df`` is read twice."""
    return df.withColumn(output_col, ratio(measure, df.agg(F.sum(measure)).scalar()))


def top_n(df: DataFrame, n: int, measure: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, numbered in a leading ``place`` column.

    Ties are broken by ``tiebreakers``, ascending with nulls last. Each task keeps only its local
    top rows, and the window processes at most ``n`` rows.
    """
    order_by = [F.desc(measure), *map(F.asc_nulls_last, tiebreakers)]
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(n).select(row_number, "*")
