"""Tests that streams match batch results regardless of order, batching, duplicates and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from starloom.operators.scd2 import find_inconsistent_members
from starloom.sources.schemas import PEOPLE, RETAIL_LINES, RETAIL_SALES, SOURCE_TABLES
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.streaming import queries
from starloom.streaming.customers import CUSTOMER_STREAM
from starloom.streaming.deliveries import DELIVERY_STREAM
from starloom.streaming.sales import DAILY_REVENUE_STREAM, RETAIL_SALES_STREAM
from starloom.warehouse.dimensions import retail_customers
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Result,
    create_arrow_table,
    assert_results_equal,
    get_public_functions,
    run_queries_concurrently,
)

STREAMING_QUERIES = get_public_functions(queries)
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def results(spark, dataset):
    return run_queries_concurrently(STREAMING_QUERIES, spark, dataset.folder)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_expected_result(results, dataset, name):
    assert_results_equal(results[name].result(), dataset.expected(name))


def write_source_batches(source_dir: Path, job):
    """Write streamed tables in randomly ordered batches with duplicates, yielding each batch ID."""
    rng = random.Random(6)
    tables = generate_edge_case_tables()
    for batch_id in range(NUM_BATCHES):
        for table in SOURCE_TABLES if batch_id == 0 else job.tables:
            rows = tables[table.name]
            if table in job.tables:
                if batch_id == 0:
                    rng.shuffle(rows)
                rows = (
                    rows[batch_id::NUM_BATCHES] + rows[: 30 * NUM_BATCHES : NUM_BATCHES]
                )
            table_dir = source_dir / f"{table.name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write and then rename so that a running stream never sees a partial file.
            pq.write_table(create_arrow_table(table, rows), source_dir / "upload")
            (source_dir / "upload").rename(table_dir / f"{batch_id}.parquet")
        yield batch_id


def run_with_crash_and_retry(
    spark, query, job, source_dir, store, monkeypatch, after_batch=lambda df: None
):
    """Run the query after each source batch and return the final result.

    The second run fails between the store commit and Spark's checkpoint commit, and is retried.
    """
    original_publish = Store.publish

    def publish_then_fail(self, tables):
        original_publish(self, tables)
        raise OSError("power cut")

    for batch_id in write_source_batches(source_dir, job):
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Store, "publish", publish_then_fail)
                query(spark, str(source_dir), store.root)
        result = query(spark, str(source_dir), store.root)
        after_batch(result)
    return result


def test_lines_join_headers_regardless_of_arrival_order(
    spark, awkward, store, tmp_path, monkeypatch
):
    query = queries.stream_sales_fact
    job = RETAIL_SALES_STREAM
    lines = run_with_crash_and_retry(
        spark, query, job, tmp_path / "in", store, monkeypatch
    )
    awkward.check("stream_sales_fact", lines)

    excluded_lines = store.read("stream.rejected_lines").union(
        store.read("stream.waiting_lines")
    )
    rejects = awkward.expected("fact_rejects")
    retail_rejects = Result(
        rejects.dtypes, [row for row in rejects.rows if row[0] == "retail"]
    )
    assert_results_equal(
        Result.of(excluded_lines.drop("source_values")), retail_rejects
    )
    assert (
        store.read("stream.waiting_lines")
        .where("source_values NOT LIKE '%order_id%'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "job",
    [RETAIL_SALES_STREAM, DAILY_REVENUE_STREAM, CUSTOMER_STREAM],
    ids=lambda job: job.name,
)
def test_batch_with_old_duplicate_skips_unrelated_files(spark, awkward, store, job):
    sale = awkward.expected("fact_sales_retail").records()[0]
    date_expr = "DATE '2025-01-02'"
    timestamp_expr = "TIMESTAMP_NTZ '2025-01-02'"
    column_exprs = {
        RETAIL_LINES: ["id", "id", sale["product_id"], 1, 1, timestamp_expr],
        RETAIL_SALES: [
            "id",
            sale["customer_id"],
            date_expr,
            date_expr,
            1,
            timestamp_expr,
        ],
        PEOPLE: ["id", date_expr, 1, *["NULL"] * 6],
    }

    def merge_batch(ids_df):
        source_dfs = {}
        for table in [PEOPLE] if PEOPLE in job.tables else [RETAIL_LINES, RETAIL_SALES]:
            schema = StructType.fromDDL(table.schema)
            source_dfs[table] = (
                ids_df.selectExpr(*map(str, column_exprs[table]))
                .toDF(*schema.names)
                .to(schema)
            )
        job.merge(Sources(spark, awkward.folder).substitute(source_dfs), store)

    for start_id in range(0, 100_000, 25_000):
        merge_batch(spark.range(start_id, start_id + 25_000))
    # Corrupt the files of the batches between the duplicate ID and the new IDs, leaving their
    # Parquet footers intact, so a scan fails unless it skips them.
    for table in store.tables().values():
        for folder in [] if table.key else store.paths(table)[1:]:
            for file in Path(folder.removeprefix("file:")).rglob("*.parquet"):
                content = file.read_bytes()
                footer_size = int.from_bytes(content[-8:-4], "little") + 8
                file.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
                file.with_name(f".{file.name}.crc").write_bytes(b"")
    merge_batch(spark.range(100_000, 100_010).union(spark.range(7, 8)))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        merge_batch(spark.range(50_000, 50_001))


def test_late_and_duplicate_lines_are_counted_once(
    spark, awkward, store, tmp_path, monkeypatch
):
    query = queries.stream_daily_revenue
    job = DAILY_REVENUE_STREAM
    daily_revenue = run_with_crash_and_retry(
        spark, query, job, tmp_path / "in", store, monkeypatch
    )
    awkward.check("stream_daily_revenue", daily_revenue)


def test_delivery_upsert_ignores_stale_order_updates(
    spark, awkward, store, tmp_path, monkeypatch
):
    query = queries.stream_delivery_upsert
    job = DELIVERY_STREAM
    orders = run_with_crash_and_retry(
        spark, query, job, tmp_path / "in", store, monkeypatch
    )
    awkward.check("stream_delivery_upsert", orders)


def test_customer_history_orders_late_extracts_by_date(
    spark, awkward, store, tmp_path, monkeypatch
):
    def assert_consistent(versions):
        assert find_inconsistent_members(versions, ["customer_id"]).isEmpty()

    query = queries.stream_customer_history
    job = CUSTOMER_STREAM
    source_dir = tmp_path / "in"
    versions = run_with_crash_and_retry(
        spark, query, job, source_dir, store, monkeypatch, assert_consistent
    )
    awkward.check("stream_customer_history", versions)
    for name in store.tables():
        assert not {"cpf_cnpj", "renda"} & set(store.read(name).columns)


def test_lookups_are_cached_across_micro_batches(spark, awkward, store, tmp_path):
    list(write_source_batches(tmp_path / "in", RETAIL_SALES_STREAM))
    sources = Sources(spark, str(tmp_path / "in"))
    cache_states = []

    def merge_and_record_cache_state(batch, target_store):
        RETAIL_SALES_STREAM.merge(batch, target_store)
        cache_states.append(retail_customers(sources).storageLevel.useMemory)

    replace(RETAIL_SALES_STREAM, merge=merge_and_record_cache_state).run(
        sources, store, files_per_batch=1
    )
    assert cache_states == [False, True, True]
    assert not retail_customers(sources).storageLevel.useMemory
    awkward.check(
        "stream_sales_fact",
        queries.stream_sales_fact(spark, sources.folder, store.root),
    )


def test_running_stream_processes_new_files(spark, awkward, store, tmp_path):
    batches = write_source_batches(tmp_path / "in", CUSTOMER_STREAM)
    next(batches)
    with ThreadPoolExecutor(1) as pool:
        paths = str(tmp_path / "in"), store.root
        future = pool.submit(
            queries.stream_customer_history, spark, *paths, every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            for _ in batches:
                stream.processAllAvailable()
            # The previous call may have used a directory listing from before the last file arrived.
            stream.processAllAvailable()
        finally:
            stream.stop()
    awkward.check("stream_customer_history", future.result())
