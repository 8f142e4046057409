"""Integrity constraints that Parquet cannot enforce, evaluated as aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bitmaps import (
    word_bits_agg_sql,
    fits_broadcast,
    has_bit_sql,
    word_index_sql,
)
from starloom.operators.frames import create_literal_df, union_by_name


class IntegrityError(RuntimeError):
    """A table was not published because it violates a constraint that downstream steps rely on."""


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from the integer ``column`` of ``rows`` to ``target_column`` of ``target``."""

    table: str
    rows: DataFrame
    column: str
    target: DataFrame
    target_column: str


def _collapse_matched_references(
    references: DataFrame, targets: DataFrame
) -> DataFrame:
    """Map matched references to the minimum target key, so partial aggregation collapses them.

    The references are returned unchanged if the bitmap of target keys is too large to broadcast.
    """
    bitmap = (
        targets.dropna()
        .groupBy("number", F.expr(f"{word_index_sql('value')} AS word"))
        .agg(
            F.expr(f"{word_bits_agg_sql('value')} AS bits"),
            F.min("value").alias("lowest"),
        )
    )
    # Safe to collect: at most one row per foreign key.
    bitmap_stats = bitmap.groupBy("number").agg(F.min("lowest"), F.count("*")).collect()
    if not bitmap_stats or not fits_broadcast(
        sum(num_words for *_, num_words in bitmap_stats)
    ):
        return references
    cases = " ".join(
        f"WHEN {fk_index} THEN {min_key}L" for fk_index, min_key, _ in bitmap_stats
    )
    value_sql = (
        f"if({has_bit_sql('bits', 'value')}, CASE number {cases} END, value) AS value"
    )
    return (
        references.withColumn("word", F.expr(word_index_sql("value")))
        .join(F.broadcast(bitmap), ["number", "word"], "left")
        .selectExpr("number", value_sql)
    )


def check_foreign_keys(
    foreign_keys: Sequence[ForeignKey], count_unused: bool = True
) -> DataFrame:
    """Return referential integrity counts for each foreign key.

    The result has rows ``checked``, ``null_keys``, ``orphans`` and distinct ``orphan_keys``.
    ``targets`` counts the target's rows and ``unused`` the unreferenced ones. Both sides of all
    foreign keys are counted per value in one aggregation, so hot keys and duplicate targets cannot
    cause fan-out. If ``count_unused`` is false, valid references need not be shuffled.
    """

    def union_key_values(key_sources: Iterable[tuple[DataFrame, str]]) -> DataFrame:
        return union_by_name(
            df.selectExpr(f"{fk_index} AS number", f"bigint({column}) AS value")
            for fk_index, (df, column) in enumerate(key_sources)
        )

    references = union_key_values((fk.rows, fk.column) for fk in foreign_keys)
    targets = union_key_values((fk.target, fk.target_column) for fk in foreign_keys)
    if not count_unused:
        references = _collapse_matched_references(references, targets)
    counts = (
        union_by_name(
            [
                references.selectExpr("*", "1 AS refers"),
                targets.selectExpr("*", "0 AS refers"),
            ]
        )
        .groupBy("number", "value")
        .agg(F.expr("sum(refers) AS uses"), F.expr("sum(1 - refers) AS targets"))
        .groupBy("number")
        .agg(
            F.expr("sum(uses) AS checked"),
            F.expr("sum(uses) FILTER (WHERE value IS NULL) AS null_keys"),
            F.expr(
                "sum(uses) FILTER (WHERE value IS NOT NULL AND targets = 0) AS orphans"
            ),
            F.expr("count_if(value IS NOT NULL AND targets = 0) AS orphan_keys"),
            F.expr("sum(targets) AS targets"),
            F.expr("sum(targets) FILTER (WHERE value IS NULL OR uses = 0) AS unused"),
        )
    )
    if not count_unused:
        counts = counts.drop("unused")
    fk_names = create_literal_df(
        counts.sparkSession,
        [(fk_index, fk.table, fk.column) for fk_index, fk in enumerate(foreign_keys)],
        "number int, table_name string, column_name string",
    )
    # Safe to broadcast: at most one row per foreign key, and none if both its tables are empty.
    return fk_names.join(F.broadcast(counts), "number", "left").drop("number").fillna(0)


def count_failures(df: DataFrame, failure_conditions: Mapping[str, str]) -> DataFrame:
    """Return ``checked`` and ``failed`` row counts for each SQL condition, named in ``item``.

    All conditions share one scan. A row fails only if the condition is true; null does not count.
    """
    counts = [
        F.struct(
            F.lit(check_name).alias("item"), F.expr(f"count_if({condition}) AS failed")
        )
        for check_name, condition in failure_conditions.items()
    ]
    summary = df.agg(F.count("*").alias("checked"), F.array(*counts).alias("counts"))
    return summary.select("checked", F.inline("counts")).select(
        "item", "checked", "failed"
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Nulls compare equal."""
    return df.groupBy(*key_cols).agg(F.count("*").alias("copies")).where("copies > 1")


def require_unique(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise IntegrityError if any key is duplicated."""
    if duplicate := find_duplicate_keys(df, key_cols).select(*key_cols).first():
        raise IntegrityError(f"{table_name} has {duplicate.asDict()} twice")


def _join_old_and_new(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    struct_sql = f"struct({', '.join(attributes)})"
    return old_df.selectExpr(*key_cols, f"{struct_sql} AS old").join(
        new_df.selectExpr(*key_cols, f"{struct_sql} AS new"), list(key_cols)
    )


def find_attribute_mismatches(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return one row per shared key and ``attribute`` that differs between dimension versions."""
    comparisons = ", ".join(
        f"struct('{name}' AS attribute, string(old.{name}) AS old_value, "
        f"string(new.{name}) AS new_value)"
        for name in attributes
    )
    return (
        _join_old_and_new(old_df, new_df, key_cols, attributes)
        .where("old IS DISTINCT FROM new")
        .selectExpr(*key_cols, f"inline(array({comparisons}))")
        .where("old_value IS DISTINCT FROM new_value")
    )


def count_mismatches(
    check_name: str, old_df: DataFrame, new_df: DataFrame, key_col: str
) -> DataFrame:
    """Count the members in both versions of a dimension, and those differing in a common column."""
    common_cols = [
        column
        for column in old_df.columns
        if column in new_df.columns and column != key_col
    ]
    return count_failures(
        _join_old_and_new(old_df, new_df, [key_col], common_cols),
        {check_name: "old IS DISTINCT FROM new"},
    )
