"""Helpers for building, combining and counting DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so no Python worker is needed."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    values = F.from_json(F.lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(values))


def literal_columns(**values: object) -> list[Column]:
    """Return named literal columns, used to tag the source of each row in a union."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def nullify_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Replace values that equal their default with null to reduce shuffle size.

    ``defaults`` must be derivable from other columns. ``restore_defaults`` is the exact inverse.
    """
    is_default = {
        name: F.col(name).eqNullSafe(default) for name, default in defaults.items()
    }
    bitmask = sum(
        F.shiftleft(flag.cast("int"), bit)
        for bit, flag in enumerate(is_default.values())
    )
    nullified = {name: F.when(~flag, F.col(name)) for name, flag in is_default.items()}
    return df.withColumns({**nullified, "_implied": bitmask})


def restore_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Restore the values that ``nullify_defaults`` replaced with null."""
    restored = {
        name: F.when(F.expr(f"getbit(_implied, {bit}) = 1"), default).otherwise(
            F.col(name)
        )
        for bit, (name, default) in enumerate(defaults.items())
    }
    return df.withColumns(restored).drop("_implied")


def tally(
    dfs: Mapping[tuple[str, ...], DataFrame],
    key_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per DataFrame with its key in ``key_cols``, ``row_count`` and ``aggregates``.

    All DataFrames share one aggregation. An empty DataFrame still gets a row, which comes from a
    placeholder whose non-key columns are null, so ``aggregates`` must ignore nulls.
    """
    spark = next(iter(dfs.values())).sparkSession
    placeholders = create_literal_df(
        spark, dfs, ", ".join(f"{name} string" for name in key_cols)
    )
    tagged_dfs = [
        df.select(
            "*", *literal_columns(**dict(zip(key_cols, key, strict=True)), _is_row=True)
        )
        for key, df in dfs.items()
    ]
    combined_df = union_by_name([placeholders, *tagged_dfs])
    return combined_df.groupBy(*key_cols).agg(
        F.count("_is_row").alias("row_count"), *aggregates
    )


def count_rows(
    dfs: Mapping[tuple[str, ...], DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, with its key in ``key_cols``."""
    return tally({key: df.select() for key, df in dfs.items()}, key_cols)
