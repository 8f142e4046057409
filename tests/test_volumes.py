"""Tests for the volume of data that loads shuffle, sort and write."""

import random
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from starloom.operators.checks import ForeignKey, check_foreign_keys
from starloom.operators.frames import (
    create_literal_df,
    restore_defaults,
    nullify_defaults,
)
from starloom.operators.joins import filter_referenced_members
from starloom.operators.keys import hash_key
from starloom.operators.scd2 import apply_snapshot, create_initial_versions
from starloom.operators.states import get_latest_rows, get_latest_rows_by_sort
from starloom.plans import reports
from starloom.session import BULK_SETTINGS, MAX_FILE_WRITERS_SETTING, bulk_step
from starloom.sources.schemas import RETAIL_LINES
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.warehouse.localities import get_latest_orders
from starloom.warehouse.model import SALES, SALES_MART, WAREHOUSE
from tests.support import collect_sorted_rows


@pytest.fixture
def written(monkeypatch, configure):
    """Capture the last DataFrame written to each table, with auto-broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written_dfs, original_write = {}, Store.write

    def record_write(store, name, df, *args, **kwargs):
        written_dfs[name] = df
        return original_write(store, name, df, *args, **kwargs)

    monkeypatch.setattr(Store, "write", record_write)
    return written_dfs


@pytest.fixture
def shuffles(configure):
    """Return a function that runs a DataFrame and lists each shuffle's columns and row count."""

    def iter_shuffle_metrics(node):
        if node.nodeName() == "Exchange":
            columns = set(re.findall(r"(\w+)#", node.output().mkString(" ")))
            yield columns, node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_metrics(node.children().apply(i))

    def collect_shuffle_metrics(df):
        configure({"spark.sql.adaptive.enabled": "false"})
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
        return list(iter_shuffle_metrics(plan))

    return collect_shuffle_metrics


def test_fact_keys_are_stored_in_under_eight_bytes_each(spark, store):
    rng = random.Random(1)
    lines = [(line_id // 3, line_id, rng.randrange(4000)) for line_id in range(20_000)]
    df = create_literal_df(
        spark, lines, "order_id bigint, line_id bigint, product_id bigint"
    )
    (folder,) = store.paths(
        store.write("a.keys", df.select(hash_key(df.columns).alias("k")))
    )
    total_bytes = sum(
        file.stat().st_size
        for file in Path(folder.removeprefix("file:")).glob("*.parquet")
    )
    assert total_bytes < 8 * len(lines)


def test_bulk_step_respects_overrides_and_restores_config(spark, configure):
    configure({MAX_FILE_WRITERS_SETTING: "3"})
    conf_before = spark.conf.getAll
    with pytest.raises(OSError), bulk_step(spark):
        conf_during = spark.conf.getAll
        raise OSError("executor lost")
    assert conf_during == BULK_SETTINGS | conf_before
    assert spark.conf.getAll == conf_before


def test_nullify_defaults_preserves_non_default_values(spark):
    pairs = [(1, 2), (2, 5), (3, None), (None, None), (None, 7)]
    df = create_literal_df(spark, pairs, "a int, b int")
    defaults = {"b": F.expr("a * 2")}
    nullified_df = nullify_defaults(df, defaults)
    assert collect_sorted_rows(nullified_df.select("b").dropna()) == [(5,), (7,)]
    assert collect_sorted_rows(
        restore_defaults(nullified_df, defaults)
    ) == collect_sorted_rows(df)


def test_product_reports_coalesce_small_files_into_few_partitions(
    spark, store, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    parallelism = spark.sparkContext.defaultParallelism
    store.replace({"dm_vendas.fato_vendas": spark.range(0, 9000, 1, 3 * parallelism)})
    lines = reports._LargePartitionStar(store, SALES_MART.name).fact(SALES)
    assert (lines.rdd.getNumPartitions(), lines.count()) == (parallelism, 9000)


@pytest.mark.parametrize("step", [1, 2**55], ids=["running keys", "scattered keys"])
def test_referenced_members_are_shuffled_only_for_sparse_keys(
    spark, configure, shuffles, step
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members = spark.range(-70, 200).selectExpr(f"id * {step} AS key", "id AS label")
    references = [(-64 * step,), (63 * step,), (63 * step,), (250 * step,), (None,)]
    referenced_df = filter_referenced_members(
        members, "key", create_literal_df(spark, references, "role bigint"), ["role"]
    )
    assert collect_sorted_rows(referenced_df) == [(-64 * step, -64), (63 * step, 63)]
    assert any("label" in columns for columns, _ in shuffles(referenced_df)) == (
        step > 1
    )


def test_ascending_ids_are_stored_in_under_one_bit_each(spark, store):
    df = spark.range(0, 90_000, 1, 1).selectExpr(
        "id div 3 AS order_id", "id AS line_id"
    )
    table = store.write("a.lines", df)
    (folder,) = store.paths(table)
    total_bytes = sum(
        file.stat().st_size
        for file in Path(folder.removeprefix("file:")).glob("*.parquet")
    )
    assert total_bytes < 2 * 90_000 / 8
    assert collect_sorted_rows(store.scan(table)) == collect_sorted_rows(df)


def test_orders_shuffle_only_latest_rows_and_one_timestamp_column(
    spark, awkward, shuffles
):
    orders = get_latest_orders(Sources(spark, awkward.folder)).select(
        "freight", "ship_city"
    )
    expected_columns = {"order_id", "loaded_at", "freight", "ship_city"}
    assert shuffles(orders) == [(expected_columns, orders.count())]


def test_sort_and_aggregation_return_same_latest_rows(spark):
    rows = [(1, 1, "a"), (1, 2, None), (1, None, "b"), (2, None, "c"), (None, 1, "")]
    df = create_literal_df(spark, rows * 2, "id int, seen int, text string")
    assert collect_sorted_rows(
        get_latest_rows_by_sort(df, ["id"], "seen")
    ) == collect_sorted_rows(get_latest_rows(df, ["id"], ["seen"]))


def test_valid_foreign_keys_are_counted_before_shuffle(spark, shuffles):
    child_df = spark.range(-9, 5010, 1, 2).selectExpr("nullif(id, 7) AS ref")
    parent_df = spark.range(-5, 5000, 1, 1).selectExpr("nullif(id, 70) AS id")
    foreign_keys = [
        ForeignKey(
            "thrice", child_df.union(child_df).union(child_df), "ref", parent_df, "id"
        ),
        ForeignKey(
            "aimless", child_df.where("ref < 0"), "ref", parent_df.where("false"), "id"
        ),
    ]
    counts = check_foreign_keys(foreign_keys, count_unused=False)
    assert collect_sorted_rows(counts) == [
        ("aimless", "ref", 9, 0, 9, 9, 0),
        ("thrice", "ref", 15_057, 3, 45, 15, 5005),
    ]
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        check_foreign_keys(foreign_keys).drop("unused")
    )
    assert max(row_count for _, row_count in shuffles(counts)) < 5100


def test_closing_versions_does_not_shuffle_the_dimension(spark, configure, shuffles):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dimension = create_initial_versions(
        spark.range(1000).selectExpr("id", "id + 1 AS sk", "0 AS price")
    )
    snapshot = spark.range(1000).selectExpr("id", "int(id % 500 = 0) AS price")
    merged_df = apply_snapshot(
        dimension, snapshot, ["id"], ["price"], "sk", date(2026, 1, 2)
    )
    closed_versions = merged_df.where("NOT is_current").select("id", "valid_to")
    assert collect_sorted_rows(closed_versions) == [
        (0, date(2026, 1, 1)),
        (500, date(2026, 1, 1)),
    ]
    assert max(row_count for _, row_count in shuffles(merged_df)) == 2
