"""Type 2 slowly changing dimensions: one row per version of a member.

A version is valid from ``valid_from`` to ``valid_to``, inclusive. The current version has a null
``valid_to``. Version 1 starts at ``BEGINNING_OF_TIME``, so facts that predate a member's first
extract still match a version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.asof import join_validity_periods
from starloom.operators.directory import LookupTable
from starloom.operators.keys import get_max_key, with_keys
from starloom.session import materialize

BEGINNING_OF_TIME = date(1900, 1, 1)
VALIDITY = ("valid_from", "valid_to", "is_current")


def _open_version_columns(version: Column, valid_from: date) -> dict[str, Column]:
    return {
        "version": version,
        "valid_from": F.expr(f"DATE '{valid_from}'"),
        "valid_to": F.expr("cast(NULL AS date)"),
        "is_current": F.lit(True),
    }


def create_initial_versions(members: DataFrame) -> DataFrame:
    """Initialize a dimension with a current version 1 for every member."""
    return members.withColumns(_open_version_columns(F.lit(1), BEGINNING_OF_TIME))


def rebuild_history(
    extracts: DataFrame, key: Sequence[str], tracked: Sequence[str], date_col: str
) -> DataFrame:
    """Rebuild the version history from dated extracts, assuming one state per member and date.

    An extract opens a new version when a tracked column differs from the previous extract, and
    supplies all of that version's attributes. Rows are deduplicated first, so the window
    processes at most one row per member and day.
    """
    attributes = [
        column for column in extracts.columns if column not in (*key, date_col)
    ]
    window_sql = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {date_col})"
    tracked_struct = f"struct({', '.join(tracked)})"
    return (
        extracts.distinct()
        .selectExpr(
            "*",
            f"{tracked_struct} IS DISTINCT FROM lag({tracked_struct}) {window_sql} AS _opens",
        )
        .where("_opens")
        .selectExpr(
            "*",
            f"row_number() {window_sql} AS version",
            f"lead({date_col}) {window_sql} AS _next",
        )
        .selectExpr(
            *key,
            "version",
            *attributes,
            f"if(version = 1, DATE '{BEGINNING_OF_TIME}', {date_col}) AS valid_from",
            "date_sub(_next, 1) AS valid_to",
            "_next IS NULL AS is_current",
        )
    )


def join_version_as_of(
    events: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    date_col: str,
    *attributes: str,
) -> DataFrame:
    """Add ``attributes`` from the dimension version valid as of each event's ``date_col``."""
    versions = history.select(*key, "valid_from", "valid_to", *attributes)
    return join_validity_periods(events, versions, key, date_col)


def find_changed_members(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Return current versions that differ from the snapshot, with its values as ``new_<column>``."""
    incoming = snapshot.selectExpr(
        *key, *(f"{column} AS new_{column}" for column in tracked)
    )
    change_condition = " OR ".join(
        f"{column} IS DISTINCT FROM new_{column}" for column in tracked
    )
    return (
        dimension.where("is_current").join(incoming, list(key)).where(change_condition)
    )


def apply_snapshot(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    surrogate_key: str,
    effective: date,
    add_new_members: bool = False,
) -> DataFrame:
    """Merge a snapshot with one row per member into the dimension and return the result.

    A changed member's current version expires the day before ``effective``. Its new version
    starts on ``effective`` with the snapshot's tracked values; untracked attributes carry over.
    Existing rows keep their surrogate keys and new rows get higher ones. Members missing from
    the snapshot are left unchanged. Members missing from the dimension are inserted as version 1
    only if ``add_new_members`` is set.
    """
    changed_members = materialize(
        find_changed_members(dimension, snapshot, key, tracked)
    )
    new_versions = changed_members.withColumns(
        {
            **{column: F.col(f"new_{column}") for column in tracked},
            **_open_version_columns(F.col("version") + 1, effective),
        }
    )
    if add_new_members:
        new_members = snapshot.join(
            dimension.select(*key).distinct(), list(key), "left_anti"
        )
        new_versions = new_versions.unionByName(
            create_initial_versions(new_members), allowMissingColumns=True
        )
    new_versions = with_keys(
        new_versions, key, surrogate_key, after=get_max_key(dimension, surrogate_key)
    )

    expiring_keys = LookupTable(changed_members.select(surrogate_key), "_ends").packed()
    existing_versions = expiring_keys.attach(dimension).withColumns(
        {
            "valid_to": F.expr(
                f"if(_ends, DATE '{effective - timedelta(days=1)}', valid_to)"
            ),
            "is_current": F.expr("is_current AND _ends IS NULL"),
        }
    )
    return existing_versions.select(*dimension.columns).unionByName(
        new_versions.select(*dimension.columns)
    )


def summarise_versions(dimension: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each member's versions: total, current, and those with an inconsistent ``valid_to``."""
    return dimension.groupBy(*key).agg(
        F.count("*").alias("versions"),
        F.expr("count_if(is_current) AS current_versions"),
        F.expr("count_if(is_current AND valid_to IS NOT NULL) AS current_with_end"),
        F.expr("count_if(NOT is_current AND valid_to IS NULL) AS closed_without_end"),
    )


def find_inconsistent_members(dimension: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return version counts for members that violate the SCD2 invariants.

    Each member must have exactly one current version, and ``valid_to`` must be null if and only
    if the version is current.
    """
    return summarise_versions(dimension, key).where(
        "current_versions <> 1 OR current_with_end > 0 OR closed_without_end > 0"
    )
