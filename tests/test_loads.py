"""Tests for the persisted warehouse: loading, building data marts, validation and reporting."""

import pytest
from pyspark.sql import functions as F
from starloom.operators.checks import IntegrityError
from starloom.plans import warehouse
from starloom.warehouse import derived
from starloom.warehouse.model import (
    CARRIER,
    LOGISTICS_MART,
    PRODUCT,
    SALES_MART,
    SUPPLIER,
    SUPPLY_MART,
)


@pytest.fixture(scope="module", params=["awkward", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_surrogate_key_collision_aborts_dimension_load(
    spark, awkward, store, monkeypatch
):
    monkeypatch.setattr(
        derived, "with_keys", lambda df, _, name: df.withColumn(name, F.lit(1))
    )
    with pytest.raises(IntegrityError, match="twice"):
        warehouse.dimensions_load(spark, awkward.folder, store.root)
    assert store.tables() == {}


def collect_failure_counts(check_results_df):
    return {(row[0], row[1]): row.failed for row in check_results_df.collect()}


def find_regressed_checks(baseline_counts, check_results_df):
    return {
        check
        for check, count in collect_failure_counts(check_results_df).items()
        if count > baseline_counts[check]
    }
