"""Test the generic operators against brute-force reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starloom.operators import asof, checks, keys, ranking
from starloom.operators.frames import create_literal_df, count_rows
from starloom.operators.hierarchy import roll_up
from starloom.operators.joins import (
    lookup,
    filter_by_id_ranges,
    filter_referenced_members,
)
from starloom.operators.states import get_earliest_rows, get_latest_rows
from tests.support import collect_sorted_rows


def test_latest_and_earliest_rows_preserve_nulls(spark):
    versions = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 5, None), (2, 6, "new")]
    df = create_literal_df(spark, versions, "id int, at int, name string")
    assert collect_sorted_rows(get_latest_rows(df, ["id"], ["at"])) == [
        (1, 2, None),
        (2, 6, "new"),
    ]
    assert collect_sorted_rows(get_earliest_rows(df, ["id"], ["at"])) == [
        (1, 1, "old"),
        (2, 5, None),
    ]


def test_lookup_matches_null_keys_only_when_null_safe(spark):
    df = create_literal_df(spark, [(None,), (1,), (1,), (2,)], "id bigint")
    lookup_df = create_literal_df(
        spark, [(None, "none"), (1, "one")], "id bigint, name string"
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "id")) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, "id", null_safe=True))[0] == (
        None,
        "none",
    )


def test_lookup_joins_int_and_bigint_keys_without_truncation(spark):
    df = create_literal_df(spark, [(1,), (2,)], "id int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (2**32 + 2, "large")], "id bigint, name string"
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "id")) == [(1, "one"), (2, None)]


def test_dimension_members_referenced_only_by_second_foreign_key_are_kept(spark):
    days_df = create_literal_df(spark, [(1,), (2,), (3,)], "day int")
    fact_df = create_literal_df(
        spark, [(1, None), (1, 2), (1, 2)], "sold int, invoiced int"
    )
    assert collect_sorted_rows(
        filter_referenced_members(days_df, "day", fact_df, ["sold", "invoiced"])
    ) == [(1,), (2,)]


def test_id_range_filter_keeps_all_join_candidates(spark):
    stored_df = spark.range(10)
    batch_df = create_literal_df(spark, [(6,), (None,), (4,)], "id bigint")
    assert collect_sorted_rows(filter_by_id_ranges(stored_df, "id", batch_df)) == [
        (4,),
        (6,),
    ]
    assert (
        collect_sorted_rows(
            filter_by_id_ranges(stored_df, "id", batch_df.where("false"))
        )
        == []
    )
    boundary_ids_df = create_literal_df(spark, [(-(2**63),), (2**63 - 1,)], "id bigint")
    sparse_ids_df = (
        spark.range(5000).selectExpr("xxhash64(id) AS id").union(boundary_ids_df)
    )
    assert filter_by_id_ranges(sparse_ids_df, "id", sparse_ids_df).count() == 5002


def test_count_rows_includes_empty_dataframes(spark):
    dfs = {("full",): spark.range(3), ("void",): spark.range(0)}
    assert collect_sorted_rows(count_rows(dfs, ["name"])) == [("full", 3), ("void", 0)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_are_correct_across_partitions(spark, by):
    rng = random.Random(5)
    teams = ["a", "a", "a", "b", None]
    rows = [
        (n, rng.choice(teams), rng.choice([None, 7, rng.randint(-99, 99)]))
        for n in range(600)
    ]

    def compute_rank(team, score):
        group_scores = [
            s for _, t, s in rows if s is not None and (t == team or not by)
        ]
        return (
            None if score is None else 1 + sum(other > score for other in group_scores)
        )

    df = create_literal_df(spark, rows, "id int, team string, score int")
    ranked_df = ranking.with_rank(df, "score", "rank", by)
    assert collect_sorted_rows(ranked_df) == [
        (*row, compute_rank(*row[1:])) for row in rows
    ]


def test_top_n_breaks_ties_by_name_with_nulls_last(spark):
    df = create_literal_df(
        spark, [(None, 5), ("b", 5), ("B", 5), ("z", 9)], "name string, score int"
    )
    top_df = ranking.top_n(df, 3, "score", ["name"])
    assert collect_sorted_rows(top_df) == [(1, "z", 9), (2, "B", 5), (3, "b", 5)]


@pytest.mark.usefixtures("many_partitions")
def test_dense_keys_are_consecutive_in_sort_order(spark):
    ids_df = spark.range(2000).selectExpr("xxhash64(id) AS id")
    keyed_rows = collect_sorted_rows(
        keys.with_dense_keys(ids_df, [F.col("id")], "key", after=10)
    )
    assert [key for _, key in keyed_rows] == list(range(11, 2011))


@pytest.mark.usefixtures("many_partitions")
def test_sparse_keys_are_unique_and_independent_of_partitioning(spark):
    members_df = spark.range(3 * keys.SEQUENCES)
    keyed_df = keys.with_keys(members_df, ["id"], "key", after=500)
    repartitioned_df = keys.with_keys(
        members_df.repartition(5).orderBy(F.desc("id")), ["id"], "key", after=500
    )
    assert keyed_df.subtract(repartitioned_df).isEmpty()
    distinct_count, min_key = keyed_df.agg(
        F.count_distinct("key"), F.min("key")
    ).first()
    assert distinct_count == members_df.count()
    assert min_key > 500


def test_hash_keys_distinguish_values_shifted_between_columns(spark):
    df = create_literal_df(
        spark, [(1, None), (None, 1), (1, 23), (12, 3)], "a int, b int"
    )
    assert df.select(keys.hash_key(["a", "b"])).distinct().count() == 4


def test_forward_fill_handles_gaps_of_any_length(spark):
    observed_dates = [
        date(2019, 12, 30),
        date(2020, 1, 2),
        date(2023, 1, 1),
        date(2023, 1, 2),
    ]
    observations = {day: value for value, day in enumerate(observed_dates)}
    first_day = min(observations)
    last_day = max(observations)
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    expected = [
        (day, *max(item for item in observations.items() if item[0] <= day))
        for day in days
    ]
    df = create_literal_df(spark, observations.items(), "seen date, value int")
    assert collect_sorted_rows(asof.forward_fill_daily(df, "seen", "day")) == expected


@pytest.mark.parametrize(
    "limit", [100, 3, 0], ids=["no busy key", "some busy keys", "all busy"]
)
def test_events_join_to_period_valid_on_event_date(spark, monkeypatch, limit):
    monkeypatch.setattr(asof, "MAX_TRIED_PERIODS", limit)
    rng = random.Random(8)
    days = [date(2024, 10, 1) + timedelta(days=n) for n in range(300)]
    periods = []
    for key, num_periods in enumerate([1, 2, 5, 40]):
        starts = sorted(rng.sample(days[40:-40], num_periods))
        ends = [
            start - timedelta(days=rng.choice([1, 1, 3])) for start in starts[1:]
        ] + [None]
        periods += [
            (key, n, *bounds) for n, bounds in enumerate(zip(starts, ends, strict=True))
        ]
    events = [(key, day) for key in (None, 0, 1, 2, 3, 4) for day in (None, *days)]

    def find_period_number(key, day):
        matches = (
            n
            for k, n, start, end in periods
            if k == key and day and start <= day <= (end or day)
        )
        return next(matches, None)

    joined_df = asof.join_validity_periods(
        create_literal_df(spark, events, "key int, day date"),
        create_literal_df(
            spark, periods, "key int, number int, valid_from date, valid_to date"
        ),
        ["key"],
        "day",
    )
    assert collect_sorted_rows(joined_df) == [
        (*event, find_period_number(*event)) for event in events
    ]


def _generate_random_parents(seed):
    rng = random.Random(seed)
    return {
        node: rng.choice([rng.randrange(60), rng.randrange(70), None])
        for node in range(60)
    }


HIERARCHIES = {
    "deep chain": {node: node - 1 for node in range(70)},
    "long cycle with a tail": {
        **{n: (n + 7) % 24 for n in range(24)},
        -1: 3,
        -2: -1,
        -3: -2,
    },
    "self-references and pairs": {1: 1, 2: 1, 3: 4, 4: 3, 5: None},
    "dense cycles": {node: (node * node + 1) % 61 for node in range(61)},
    "forest": _generate_random_parents(2),
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roll_up_counts_each_descendant_once(spark, parents):
    subtrees = {node: set() for node in parents}
    for descendant in parents:
        ancestor = descendant
        while ancestor in parents and descendant not in subtrees[ancestor]:
            subtrees[ancestor].add(descendant)
            ancestor = parents[ancestor]

    nodes_df = create_literal_df(spark, parents.items(), "id bigint, boss bigint")
    totals_df = roll_up(
        nodes_df.selectExpr("*", "1L AS n", "id AS value"), "id", "boss", ["n", "value"]
    )
    assert collect_sorted_rows(totals_df) == sorted(
        (node, len(subtree), sum(subtree)) for node, subtree in subtrees.items()
    )


def test_duplicate_target_keys_do_not_inflate_foreign_key_counts(spark):
    df = create_literal_df(spark, [(1,), (1,), (None,), (8,), (8,), (9,)], "ref bigint")
    target_df = create_literal_df(spark, [(1,), (1,), (2,)], "id bigint")
    counts_df = checks.check_foreign_keys(
        [checks.ForeignKey("t", df, "ref", target_df, "id")]
    )
    assert counts_df.drop("table_name", "column_name").first().asDict() == dict(
        checked=6, null_keys=1, orphans=3, orphan_keys=2, targets=3, unused=1
    )


def test_attribute_comparison_is_null_safe(spark):
    schema = "id int, name string, price decimal(12,2)"
    old_df = create_literal_df(
        spark, [(1, None, "0.5"), (2, "a", None), (3, "gone", None)], schema
    )
    new_df = create_literal_df(
        spark, [(1, None, None), (2, "a ", None), (4, "new", None)], schema
    )
    mismatches_df = checks.find_attribute_mismatches(
        old_df, new_df, ["id"], ["name", "price"]
    )
    assert collect_sorted_rows(mismatches_df) == [
        (1, "price", "0.50", None),
        (2, "name", "a", "a "),
    ]
