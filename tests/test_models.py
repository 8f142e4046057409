"""Test regression and clustering against independent NumPy reference implementations."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starloom.analytics import queries
from starloom.operators.clustering import fit_k_means
from starloom.operators.frames import create_literal_df
from starloom.operators.regression import fit_linear_regression
from tests.brute_force import (
    assert_well_clustered,
    compute_squared_centroid_distances,
    standardise,
)
from tests.support import collect_sorted_rows, write_sources


def write_revenue_sources(source_dir, revenue_by_date):
    """Write source tables with one sale per date and amount, for a single customer and product."""
    sales = list(enumerate(revenue_by_date.items()))
    loaded_at = datetime(2026, 10, 1)
    extracted_on = date(2024, 9, 1)
    return write_sources(
        source_dir,
        pessoas=[dict(id_pessoa=1, extracted_on=extracted_on, tipo_pessoa=1)],
        produtos=[
            dict(
                id_produto=1,
                origem="RETAIL",
                extracted_on=extracted_on,
                categoria="Chá",
            )
        ],
        vendas=[
            dict(id_venda=sale_id, id_pessoa=1, data_venda=day, loaded_at=loaded_at)
            for sale_id, (day, _) in sales
        ],
        itens_vendas=[
            dict(
                id_itemvenda=sale_id,
                id_venda=sale_id,
                id_produto=1,
                quantidade=1,
                vlr_unitario=Decimal(str(amount)),
                loaded_at=loaded_at,
            )
            for sale_id, (_, amount) in sales
        ],
    )


def test_regression_on_sparse_series_matches_dense_fit(spark):
    rng = np.random.default_rng(4)
    features = np.column_stack([np.arange(30), rng.integers(0, 2, 30), np.full(30, 5)])
    series = rng.integers(-500, 5000, (4, 30)) * (rng.random((4, 30)) < 0.6)
    sparse_rows = [(s, t, int(y)) for (s, t), y in np.ndenumerate(series) if y]
    fitted_df = fit_linear_regression(
        create_literal_df(spark, sparse_rows, "series int, at int, y decimal(24,2)"),
        create_literal_df(
            spark,
            features[:, [0, 0, 1, 2]].tolist(),
            "at int, t int, flag int, five int",
        ),
        "at",
        ["t", "flag", "five"],
        "y",
        by=["series"],
    )
    design_matrix = np.column_stack([np.ones(30), features[:, :2]])
    for y, (_, *coefficients, r2) in zip(
        series, collect_sorted_rows(fitted_df), strict=True
    ):
        expected, residual, *_ = np.linalg.lstsq(design_matrix, y)
        assert coefficients == pytest.approx([*expected, 0])
        assert r2 == pytest.approx(1 - residual[0] / (30 * y.var()))


def test_monthly_forecast_captures_december_seasonality(spark, tmp_path):
    # A grocer's monthly revenue from October 2024 to September 2026.
    amounts = [
        *(
            24596.93,
            26653.14,
            49331.29,
            22526.90,
            21516.77,
            26432.49,
            24004.53,
            19587.31,
        ),
        *(
            22972.75,
            25255.47,
            25996.51,
            22754.07,
            19409.79,
            23387.83,
            41801.97,
            24196.64,
        ),
        *(
            22765.82,
            21572.00,
            24877.61,
            27294.06,
            27452.57,
            23651.81,
            24422.35,
            21376.72,
        ),
    ]
    months = [date(2024 + month // 12, month % 12 + 1, 15) for month in range(9, 33)]
    source_dir = write_revenue_sources(
        tmp_path, dict(zip(months, amounts, strict=True))
    )
    rows = collect_sorted_rows(queries.monthly_forecast(spark, source_dir))
    assert [row[:3] for row in rows] == [
        (1, "2026-10", 23372.34),
        (2, "2026-11", 23340.58),
        (3, "2026-12", 44994.89),
    ]
    trend, december_effect, r2 = rows[0][3:]
    assert (round(trend, 2), round(december_effect, 2), round(r2, 3)) == (
        -31.76,
        21686.08,
        0.866,
    )


def test_constant_series_without_december_has_flat_forecast_and_null_r2(
    spark, tmp_path
):
    source_dir = write_revenue_sources(
        tmp_path, {date(2025, month, 3): 10.1 for month in (2, 5, 11)}
    )
    assert collect_sorted_rows(queries.monthly_forecast(spark, source_dir)) == [
        (horizon, period, 10.1, 0, 0, None)
        for horizon, period in enumerate(["2025-12", "2026-01", "2026-02"], start=1)
    ]


def test_forecasts_are_empty_with_insufficient_history(spark, tmp_path):
    source_dir = write_revenue_sources(
        tmp_path, {date(2025, 1, 1): 5, date(2025, 3, 24): 7}
    )
    assert queries.monthly_forecast(spark, source_dir).isEmpty()
    assert queries.daily_forecast(spark, source_dir).isEmpty()


def test_daily_forecast_fits_weekly_seasonality_without_holdout_leakage(
    spark, tmp_path
):
    days = [date(2025, 5, 5) + timedelta(days=n) for n in range(90)]
    baseline = {day: 100 + n + 40 * day.weekday() for n, day in enumerate(days)}
    actuals = {**baseline, **{day: 1 for day in days[-28:]}}
    del actuals[days[-5]]
    rows = collect_sorted_rows(
        queries.daily_forecast(spark, write_revenue_sources(tmp_path, actuals))
    )
    assert [row[:2] for row in rows] == [
        (day, actuals.get(day, 0)) for day in days[-28:]
    ]
    assert [row[2] for row in rows] == pytest.approx(
        [baseline[day] for day in days[-28:]]
    )


def cluster(spark, points, partitions=4):
    df = create_literal_df(spark, points, "a double, b double, c double").repartition(
        partitions
    )
    model = fit_k_means(df, df.columns, k=3, starts=10, seed=42)
    return np.array(collect_sorted_rows(df.select("*", model.cluster)))


def test_k_means_on_skewed_data_matches_brute_force_quality(spark):
    points = np.random.default_rng(1).lognormal(size=(1500, 3)).tolist()
    result = cluster(spark, points)
    assert_well_clustered(result[:, :3], result[:, 3])
    assert np.array_equal(result, cluster(spark, points[::-1], partitions=7))


def test_k_means_collects_only_centroids_to_driver(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "exp(randn(1)) AS a", "id % 3 AS b", "rand(2) AS c"
    )
    original_collect = type(df).collect
    row_counts = []

    def collect_spy(self):
        row_counts.append(len(rows := original_collect(self)))
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", collect_spy)
        model = fit_k_means(df, df.columns, k=3, starts=10, seed=42)
    assert 10 * 3 in row_counts and max(row_counts) <= 10 * 3 * 3
    result = np.array(df.select("*", model.cluster).collect())
    nearest_cluster = compute_squared_centroid_distances(
        standardise(result[:, :3]), result[:, 3]
    ).argmin(axis=1)
    assert (nearest_cluster == result[:, 3]).mean() >= 0.999


@pytest.mark.parametrize(
    "points, clusters",
    [
        ([(1, 1, 1)] * 3, 1),
        ([(1, 1, 1), (1, 1, 2), (1, 1, 2)], 2),
        ([(0, 1, 0), (0, 1, 0.01), (0, 1, 0.01), (0, 1, 50_000)], 3),
    ],
    ids=["one point", "two points", "two close points and an outlier"],
)
def test_cluster_count_matches_distinct_points_up_to_k(spark, points, clusters):
    assert len(set(cluster(spark, points)[:, 3])) == clusters
