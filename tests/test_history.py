"""Tests for jobs that update stored tables incrementally."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from starloom.plans import incremental, key_map
from starloom.sources.schemas import RETAIL_LINES, RETAIL_SALES, SOURCE_TABLES
from starloom.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Result,
    create_arrow_table,
    assert_results_equal,
    collect_sorted_rows,
    write_sources,
)


def test_new_customers_continue_existing_surrogate_key_sequence(
    spark, awkward, store, tmp_path
):
    tables = generate_edge_case_tables()
    initial_tables = {
        name: [row for row in tables[name] if row["extracted_on"] < date(2025, 1, 1)]
        for name in ("pessoas", "export_masters")
    }
    initial_source_dir = write_sources(tmp_path / "early", **initial_tables)
    initial_keys_df = key_map.surrogate_key_append(
        spark, initial_source_dir, store.root
    )
    assert (
        0 < initial_keys_df.count() < len(awkward.expected("surrogate_key_append").rows)
    )
    for _ in range(2):
        keys_df = key_map.surrogate_key_append(spark, awkward.folder, store.root)
        awkward.check("surrogate_key_append", keys_df)


def test_incremental_load_is_idempotent_and_recovers_from_failure(
    spark, awkward, store, monkeypatch
):
    def load_through(last_month):
        lines_df = incremental.incremental_sales_load(
            spark, awkward.folder, store.root, last_month
        )
        return Result.of(lines_df)

    def get_expected_through(last_month):
        full_result = awkward.expected("incremental_sales_load")
        return Result(
            full_result.dtypes,
            [row for row in full_result.rows if row[4] <= last_month],
        )

    def fail_publish(*_):
        raise OSError("connection lost")

    assert_results_equal(load_through("2024-12"), get_expected_through("2024-12"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "publish", fail_publish)
        load_through("2025-06")
    assert_results_equal(load_through("2025-01"), get_expected_through("2025-01"))

    tables_before = store.tables()
    assert_results_equal(load_through("2025-01"), get_expected_through("2025-01"))
    assert_results_equal(load_through("2024-11"), get_expected_through("2025-01"))
    assert store.tables() == tables_before
    assert_results_equal(load_through(None), awkward.expected("incremental_sales_load"))


def test_incremental_load_completes_partially_loaded_month(
    spark, awkward, store, tmp_path
):
    tables = generate_edge_case_tables()
    for name in ("vendas", "itens_vendas"):
        tables[name] = [
            row for row in tables[name] if row["loaded_at"] < datetime(2025, 3, 15)
        ]
    for source_dir in (write_sources(tmp_path / "mid-march", **tables), awkward.folder):
        lines_df = incremental.incremental_sales_load(spark, source_dir, store.root)
    awkward.check("incremental_sales_load", lines_df)


def test_no_lines_are_lost_when_files_arrive_late_or_share_a_timestamp(
    spark, awkward, store, tmp_path
):
    """Each batch spans the full time range, and some rows are redelivered."""
    tables = generate_edge_case_tables()
    for batch in range(3):
        for table in (RETAIL_LINES, RETAIL_SALES) if batch else SOURCE_TABLES:
            rows = tables[table.name]
            if table in (RETAIL_LINES, RETAIL_SALES):
                rows = rows[batch::3] + (rows[:30] if table.may_repeat else [])
            table_dir = tmp_path / "in" / f"{table.name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(table, rows), table_dir / f"{batch}.parquet"
            )
        lines_df = incremental.incremental_sales_load(
            spark, str(tmp_path / "in"), store.root
        )
    awkward.check("incremental_sales_load", lines_df)

    excluded_df = store.read("monthly.rejected_lines").union(
        store.read("monthly.waiting_lines")
    )
    processed_ids = collect_sorted_rows(
        lines_df.select("line_id").union(excluded_df.select("record_id"))
    )
    assert processed_ids == sorted(
        {(line["id_itemvenda"],) for line in tables["itens_vendas"]}
    )
