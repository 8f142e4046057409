"""Tests for physical plan properties that determine whether jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.analytics import queries as analytics
from starloom.analytics.sales import weekday_seasonality
from starloom.operators.joins import join_parents, lookup
from starloom.session import FORCE_SKEW_JOIN_SETTING
from starloom.sources.schemas import RETAIL, RETAIL_LINES, RETAIL_SALES
from starloom.sources.tables import Sources
from starloom.warehouse import queries as warehouse
from starloom.warehouse.derived import DerivedStar
from starloom.warehouse.model import SALES

# The JVM interprets methods with more bytes of bytecode than this instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the skew threshold to 8 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def get_skew_join_keys(df, explain):
    """Execute the DataFrame and return the first key of each join that split a skewed partition."""
    df.collect()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", explain(df)))


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_applies_between_aggregations_on_join_key(spark, explain):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "hash(id) AS v"
    )
    lookup_df = spark.range(90_000).selectExpr("id div 2 AS key").groupBy("key").count()
    totals = lookup(df, lookup_df, "key").groupBy("key").sum("v", "count")
    assert get_skew_join_keys(totals, explain) == {"key"}


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_applies_to_order_product_and_customer_keys(spark, sample, explain):
    sources = Sources(spark, sample.folder)
    lines = spark.range(0, 150_000, 1, 8).selectExpr(
        "xxhash64(id) AS id_itemvenda",
        "if(id % 3 = 0, 1, xxhash64(id div 3)) AS id_venda",
        "if(id % 3 = 1, 1, id % 400) AS id_produto",
        "1 AS quantidade",
        "cast(id AS decimal(12,3)) AS vlr_unitario",
        "localtimestamp() AS loaded_at",
    )
    headers = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id = 0, 1, xxhash64(id)) AS id_venda",
        "if(id % 3 = 0, 1, id % 2000) AS id_pessoa",
        "DATE '2025-01-02' AS data_venda",
        "date(NULL) AS data_faturamento",
        "localtimestamp() AS loaded_at",
    )
    star = DerivedStar(sources.substitute({RETAIL_LINES: lines, RETAIL_SALES: headers}))
    skew_join_keys = get_skew_join_keys(star.fact(SALES, RETAIL), explain)
    assert skew_join_keys == {"order_id", "product_id", "customer_id"}


@pytest.mark.usefixtures("as_if_large", "many_partitions")
@pytest.mark.parametrize(
    "splits", ["true", "false"], ids=["own session", "default session"]
)
@pytest.mark.parametrize(
    "hot_row",
    ["7L, id", "bigint(NULL), id", "-1L, id", "7L, 0L"],
    ids=["one order", "no order", "unknown order", "copies of one line"],
)
def test_join_parents_balances_partitions_with_hot_key(
    spark, configure, hot_row, splits
):
    configure({FORCE_SKEW_JOIN_SETTING: splits})
    lines = (
        spark.range(0, 900_000, 1, 8)
        .selectExpr(
            f"if(id % 3 = 0, array({hot_row}), array(id div 4, id div 2 * 2 + 1)) AS ids"
        )
        .selectExpr("ids[0] AS order_id", "ids[1] AS line_id")
    )
    headers = spark.range(200_000).selectExpr("id AS order_id", "id % 9 AS shop")
    joined_df = join_parents(
        lines, headers, "order_id", child="line_id", has_copies=True
    )

    partition_stats = joined_df.groupBy(F.spark_partition_id()).agg(
        F.max("line_id"), F.count("*")
    )
    row_counts = [count for *_, count in partition_stats.collect()]
    assert max(row_counts) < 0.2 * sum(row_counts)
    expected_df = lines.distinct().join(headers, "order_id", "left")
    assert sum(row_counts) == expected_df.count()
    assert joined_df.exceptAll(expected_df).isEmpty()


def test_retail_lines_are_joined_and_deduplicated_in_one_shuffle(
    spark, sample, explain
):
    plan = explain(warehouse.fact_sales_retail(spark, sample.folder))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(([^)]*)", plan)
    assert (
        len([keys for keys in shuffle_keys if "order_id" in keys or "line_id" in keys])
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.approx_customer_reach,
        analytics.mart_history_retained,
        analytics.revenue_by_state,
    ],
)
def test_queries_that_reuse_retail_lines_scan_them_once(spark, sample, explain, query):
    assert (
        explain(query(spark, sample.folder), "formatted").count("itens_vendas.parquet")
        == 1
    )


def test_offers_are_limited_to_top_two_before_shuffle(spark, sample, explain):
    plan = explain(analytics.cheapest_supplier(spark, sample.folder))
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)


def test_unused_lookups_and_columns_are_pruned(spark, sample, explain):
    plan = explain(analytics.monthly_revenue(spark, sample.folder), "formatted")
    assert not re.search("enderecos|logradouros|external_files", plan)
    assert not re.search(r"ReadSchema.*(cpf_cnpj|ship_city|notes|nome)", plan)
    plan = explain(analytics.holiday_lead_time(spark, sample.folder), "formatted")
    assert not re.search("order_details|export_masters", plan)


def test_state_and_municipality_queries_scan_orders_once(spark, sample, explain):
    state_plan = explain(analytics.revenue_by_state(spark, sample.folder), "formatted")
    per_capita_plan = explain(
        analytics.sales_per_inhabitant(spark, sample.folder), "formatted"
    )
    assert (
        state_plan.count("export_orders.parquet")
        == per_capita_plan.count("export_orders.parquet")
        == 1
    )
    assert "external_files" not in state_plan


def test_single_table_filters_are_pushed_down(spark, sample, explain):
    plan = explain(analytics.monthly_revenue(spark, sample.folder), "formatted")
    pushed_filters = dict(re.findall(r"(\w+)\.parquet\]\nPushedFilters: (.*)", plan))
    assert "IsNotNull(vlr_unitario)" in pushed_filters["itens_vendas"]
    assert "LessThanOrEqual(data_venda,2026-12-31)" in pushed_filters["vendas"]
    assert "LessThan(discount,10.0)" in pushed_filters["order_details"]


def test_building_query_does_not_trigger_jobs_or_change_config(
    spark, sample, configure
):
    configure({FORCE_SKEW_JOIN_SETTING: "false"})
    sc = spark.sparkContext
    conf_before = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "building")
    try:
        analytics.monthly_revenue(spark, sample.folder)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("building") == []
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    "query",
    [
        warehouse.fact_sales_retail,
        warehouse.fact_sales_export,
        warehouse.fact_purchases,
        warehouse.fact_deliveries,
        analytics.discount_cost,
    ],
)
def test_fact_pipelines_are_jit_compilable(spark, sample, configure, explain, query):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = query(spark, sample.folder)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", explain(df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
