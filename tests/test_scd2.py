from datetime import date

import pytest

from starloom.operators import scd2
from starloom.operators.frames import create_literal_df
from tests.support import collect_sorted_rows

START = scd2.BEGINNING_OF_TIME
MARCH = date(2025, 3, 1)
END_OF_FEBRUARY = date(2025, 2, 28)
MEMBER_SCHEMA = "id int, price int, colour string"


@pytest.fixture
def dimension(spark):
    members = [
        (1, 10, "red"),
        (2, 10, "red"),
        (3, None, "red"),
        (4, 10, "red"),
        (5, 10, "red"),
    ]
    members_df = create_literal_df(spark, members, MEMBER_SCHEMA).selectExpr(
        "*", "id * 7L AS sk"
    )
    return scd2.create_initial_versions(members_df)


def merge(dimension, snapshot, effective_date=MARCH, **options):
    snapshot_df = create_literal_df(dimension.sparkSession, snapshot, MEMBER_SCHEMA)
    return scd2.apply_snapshot(
        dimension, snapshot_df, ["id"], ["price"], "sk", effective_date, **options
    )


def test_only_tracked_changes_to_existing_members_create_versions(dimension):
    snapshot = [
        (1, 11, "blue"),
        (2, 10, "blue"),
        (3, 10, None),
        (4, None, "red"),
        (6, 1, "red"),
    ]
    merged_df = merge(dimension, snapshot)
    assert collect_sorted_rows(
        merged_df.select("id", "version", "price", "colour", *scd2.VALIDITY)
    ) == [
        (1, 1, 10, "red", START, END_OF_FEBRUARY, False),
        (1, 2, 11, "red", MARCH, None, True),
        (2, 1, 10, "red", START, None, True),
        (3, 1, None, "red", START, END_OF_FEBRUARY, False),
        (3, 2, 10, "red", MARCH, None, True),
        (4, 1, 10, "red", START, END_OF_FEBRUARY, False),
        (4, 2, None, "red", MARCH, None, True),
        (5, 1, 10, "red", START, None, True),
    ]
    assert collect_sorted_rows(
        merged_df.where("version = 1").select("id", "sk")
    ) == collect_sorted_rows(dimension.select("id", "sk"))
    assert (
        merged_df.where("version = 2 AND sk > 35").select("sk").distinct().count() == 3
    )
    assert collect_sorted_rows(merge(merged_df, snapshot)) == collect_sorted_rows(
        merged_df
    )


def test_second_change_preserves_first_version(dimension):
    merged_df = merge(
        merge(dimension, [(1, 11, "red")]), [(1, 10, "red")], date(2025, 4, 1)
    )
    assert collect_sorted_rows(
        merged_df.where("id = 1").select("version", "price", "valid_to")
    ) == [
        (1, 10, END_OF_FEBRUARY),
        (2, 11, date(2025, 3, 31)),
        (3, 10, None),
    ]


def test_new_members_are_inserted_when_enabled(dimension):
    merged_df = merge(dimension, [(6, 1, "green")], add_new_members=True)
    assert collect_sorted_rows(merged_df.where("sk > 35").drop("sk")) == [
        (6, 1, "green", 1, START, None, True)
    ]


def test_rebuild_history_skips_unchanged_rows_and_versions_reverted_values(spark):
    extracts = [(4, 10), (1, None), (3, 11), (2, None), (3, 11), (5, 10), (6, None)]
    rows = [(1, date(2025, month, 1), price) for month, price in extracts]
    df = create_literal_df(spark, rows, "id int, seen date, price int")
    assert collect_sorted_rows(scd2.rebuild_history(df, ["id"], ["price"], "seen")) == [
        (1, 1, None, START, END_OF_FEBRUARY, False),
        (1, 2, 11, MARCH, date(2025, 3, 31), False),
        (1, 3, 10, date(2025, 4, 1), date(2025, 5, 31), False),
        (1, 4, None, date(2025, 6, 1), None, True),
    ]


def test_detects_all_inconsistency_types(spark):
    versions = [
        *(("sound", MARCH, False), ("sound", None, True)),
        *(("two current", None, True), ("two current", None, True)),
        ("none current", MARCH, False),
        ("current ends", MARCH, True),
        *(("closed is open", None, False), ("closed is open", None, True)),
    ]
    df = create_literal_df(
        spark, versions, "id string, valid_to date, is_current boolean"
    )
    assert collect_sorted_rows(scd2.find_inconsistent_members(df, ["id"])) == [
        ("closed is open", 2, 1, 0, 1),
        ("current ends", 1, 1, 1, 0),
        ("none current", 1, 0, 0, 0),
        ("two current", 2, 2, 0, 0),
    ]


def test_as_of_join_matches_new_version_on_effective_date(spark):
    versions = [
        (1, 10, START, END_OF_FEBRUARY),
        (1, 11, MARCH, None),
        (2, None, START, None),
    ]
    expected = [
        (None, MARCH, None),
        (1, None, None),
        (1, date(1899, 12, 31), None),
        (1, END_OF_FEBRUARY, 10),
        (1, MARCH, 11),
        (1, MARCH, 11),
        (2, MARCH, None),
        (3, MARCH, None),
    ]
    history = create_literal_df(
        spark, versions, "id int, price int, valid_from date, valid_to date"
    )
    events = create_literal_df(spark, [row[:2] for row in expected], "id int, day date")
    assert (
        collect_sorted_rows(
            scd2.join_version_as_of(events, history, ["id"], "day", "price")
        )
        == expected
    )
