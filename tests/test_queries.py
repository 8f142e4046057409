"""Test every source-table query on realistic, edge-case and empty datasets."""

from collections import defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest

from starloom.analytics import queries as analytics
from starloom.analytics.customers import SEGMENTATION_FEATURES, SEGMENTS
from starloom.definitions import SqlDefinitions
from starloom.quality import queries as quality
from starloom.warehouse import queries as warehouse
from tests.brute_force import assert_well_clustered
from tests.support import (
    assert_results_equal,
    get_public_functions,
    run_queries_concurrently,
)

QUERIES = (
    get_public_functions(warehouse)
    | get_public_functions(quality)
    | get_public_functions(analytics)
)
QUERIES_WITH_SQL = sorted(set(QUERIES).intersection(SqlDefinitions()))


@pytest.fixture(scope="module")
def results(spark, dataset):
    futures = run_queries_concurrently(QUERIES, spark, dataset.folder)
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, dataset, name):
    assert_results_equal(results(name), dataset.expected(name))


@pytest.mark.parametrize(
    "name", ["product", "customer", "supplier", "seller", "carrier"]
)
def test_dimension_has_expected_members_and_unique_surrogate_keys(
    results, dataset, name
):
    members = results(f"dim_{name}")
    assert_results_equal(
        members.without(f"{name}_sk"), dataset.expected(f"{name}_members")
    )
    assert len(set(members.column(f"{name}_sk")) - {None}) == len(members.rows)


def test_approx_customer_reach_is_within_tolerance(results, dataset):
    exact = {row[:4]: row[4:] for row in dataset.expected("exact_customer_reach").rows}
    estimated = {row[:4]: row[4:] for row in results("approx_customer_reach").rows}
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(results, dataset):
    deliveries_by_carrier = defaultdict(list)
    for delivery in dataset.expected("fact_deliveries").records():
        deliveries_by_carrier[delivery["carrier_id"]].append(delivery)
    estimates = results("approx_delivery_quantiles")
    assert sorted(estimates.column("carrier_id")) == sorted(
        deliveries_by_carrier.keys() - {None}
    )

    for carrier in estimates.records():
        orders = deliveries_by_carrier[carrier["carrier_id"]]
        assert carrier["orders"] == len(orders)
        assert carrier["shipped"] == sum(
            order["lead_days"] is not None for order in orders
        )
        for metric, column in (("lead", "lead_days"), ("freight", "freight")):
            values = sorted(
                order[column] for order in orders if order[column] is not None
            )
            for label, quantile in (("p50", 0.5), ("p95", 0.95)):
                rank_tolerance = 0.001 * len(values) + 1
                accepted_values = [
                    v
                    for rank, v in enumerate(values, 1)
                    if abs(rank - quantile * len(values)) <= rank_tolerance
                ]
                assert carrier[f"{metric}_{label}"] in (accepted_values or [None])


def test_customer_segments_are_well_clustered(results, dataset):
    segments = results("customer_segments")
    expected = dataset.expected("customer_rfm").without("last_purchase")
    assert_results_equal(segments.without("segment"), expected)
    if segments.rows:
        points = list(zip(*map(segments.column, SEGMENTATION_FEATURES), strict=True))
        assert_well_clustered(points, segments.column("segment"))


def test_segment_summary_matches_customer_segments(results):
    customers = results("customer_segments").records()
    summary = sorted(results("segment_summary").rows)
    assert [row[0] for row in summary] == list(SEGMENTS if customers else [])
    assert [row[4] for row in summary] == sorted(
        (row[4] for row in summary), reverse=True
    )
    for segment, size, *means in summary:
        members = [customer for customer in customers if customer["segment"] == segment]
        expected_means = [
            float(mean(member[feature] for member in members))
            for feature in SEGMENTATION_FEATURES
        ]
        assert size == len(members)
        assert means == pytest.approx(expected_means, abs=0.0501)


def test_daily_forecast_matches_least_squares_fit_on_training_period(results, dataset):
    revenue = {
        day["sale_date"]: day["revenue"]
        for day in dataset.expected("stream_daily_revenue").records()
        if day["origin"] == "RETAIL"
    }
    forecast = sorted(results("daily_forecast").rows)
    if not revenue:
        assert forecast == []
        return

    calendar = {
        day["calendar_date"]: day for day in dataset.expected("calendar_days").records()
    }
    days = [
        min(revenue) + timedelta(n)
        for n in range((max(revenue) - min(revenue)).days + 1)
    ]
    design_matrix = np.array(
        [
            [t, day["month"] == 12, day["is_holiday"], day["is_optional_day"]]
            + [day["weekday"] == weekday for weekday in range(1, 8)]
            for t, day in enumerate(map(calendar.get, days))
        ]
    )
    coefficients = np.linalg.lstsq(
        design_matrix[:-28], [float(revenue.get(day, 0)) for day in days[:-28]]
    )[0]
    assert [row[:2] for row in forecast] == [
        (day, revenue.get(day, 0)) for day in days[-28:]
    ]
    assert [row[2] for row in forecast] == pytest.approx(
        design_matrix[-28:] @ coefficients
    )
