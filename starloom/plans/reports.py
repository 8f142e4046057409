"""Export the standard analyses of the stored warehouse and marts as delimited reports."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.analytics import customers, forecast, logistics, sales, supply
from starloom.analytics.summary import executive_summary
from starloom.operators.frames import count_rows
from starloom.plans.marts import ensure_marts
from starloom.plans.warehouse import qualified_table_name
from starloom.session import run_concurrently
from starloom.sources.formats import DELIMITED
from starloom.sources.store import Store, TableMetadata
from starloom.sources.tables import Sources
from starloom.warehouse.model import (
    DAY,
    FACTS,
    LOGISTICS_MART,
    MARTS,
    REPORTS,
    SALES_MART,
    SUPPLY_MART,
    Fact,
)
from starloom.warehouse.star import Star, StoredStar

log = logging.getLogger(__name__)

HEADLINES = "summary.headlines"
SEGMENT_PROFILES = "07a_segmentos_resumo"
SEGMENT_MEMBERS = "07b_clientes_segmentados"
FORECAST = "08_previsao"

# Keeps a task's partial aggregates to a few hundred MB, even if every row has a distinct product.
ROWS_PER_SUMMING_TASK = 4_000_000


class _LargePartitionStar(StoredStar):
    """Coalesces facts into large partitions, as each task shuffles a partial sum per product."""

    def fact(self, fact: Fact, origin: str | None = None) -> DataFrame:
        df = super().fact(fact, origin)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.coalesce(
            max(parallelism, math.ceil(df.count() / ROWS_PER_SUMMING_TASK))
        )


def count_table_rows(store: Store) -> DataFrame:
    """Count the rows in the day dimension and in each warehouse and mart fact table."""
    table_names = [qualified_table_name(table) for table in (*FACTS, DAY)]
    table_names += [qualified_table_name(mart.fact, mart.name) for mart in MARTS]
    return count_rows({(name,): store.read(name) for name in table_names}, ["name"])


def _build_segment_reports(sales_mart: Star) -> dict[str, DataFrame]:
    """Build the segment profile and membership reports from a single fitted model."""
    segments_df = customers.customer_segments(sales_mart)
    return {
        SEGMENT_PROFILES: customers.summarise_segments(segments_df).orderBy("segment"),
        SEGMENT_MEMBERS: segments_df.orderBy(F.desc("total_value"), "customer_id"),
    }


def _build_forecast_report(warehouse: Star) -> dict[str, DataFrame]:
    return {FORECAST: forecast.monthly_forecast(warehouse).orderBy("months_ahead")}


def _build_calendar_reports(warehouse: Star) -> dict[str, DataFrame]:
    return {
        "01_evolucao_mensal": sales.monthly_revenue(warehouse).orderBy(
            "period", "origin"
        ),
        "04a_por_dia_semana": sales.weekday_seasonality(warehouse).orderBy("weekday"),
        "04b_feriado_vs_comum": sales.day_type_seasonality(warehouse).orderBy(
            "day_type"
        ),
    }


def _build_product_reports(sales_mart: Star, supply_mart: Star) -> dict[str, DataFrame]:
    margins_df = supply.product_margin(sales_mart, supply_mart)
    return {
        "02_top_produtos": sales.top_products_by_revenue(sales_mart),
        "06_margem_por_produto": margins_df.orderBy(
            F.desc_nulls_first("unit_margin"), "product_id"
        ),
    }


def _build_mart_reports(sales_mart: Star, logistics_mart: Star) -> dict[str, DataFrame]:
    carriers_df = logistics.carrier_performance(logistics_mart)
    return {
        "03_faturamento_uf": sales.revenue_by_state(sales_mart),
        "05_transportadoras": carriers_df.orderBy(
            F.asc_nulls_last("mean_lead_days"), "carrier_name"
        ),
    }


def export_reports(store: Store, output: Store) -> list[str]:
    """Overwrite all reports and the executive summary in ``output``; return the report names."""
    warehouse = StoredStar(store)
    sales_mart, supply_mart, logistics_mart = (
        StoredStar(store, mart.name)
        for mart in (SALES_MART, SUPPLY_MART, LOGISTICS_MART)
    )

    def write_reports(reports: dict[str, DataFrame]) -> dict[str, TableMetadata]:
        return output.write_all(
            {f"{REPORTS}.{name}": reports[name] for name in reports}, DELIMITED
        )

    jobs = {
        "segments": lambda: write_reports(_build_segment_reports(sales_mart)),
        "forecast": lambda: write_reports(_build_forecast_report(warehouse)),
        "calendar": lambda: write_reports(_build_calendar_reports(warehouse)),
        "products": lambda: write_reports(
            _build_product_reports(
                _LargePartitionStar(store, SALES_MART.name), supply_mart
            )
        ),
        "marts": lambda: write_reports(_build_mart_reports(sales_mart, logistics_mart)),
        "overview": lambda: write_reports(
            {"00_visao_geral": count_table_rows(store).orderBy("name")}
        ),
        "headlines": lambda: output.write_all(
            {HEADLINES: executive_summary(sales_mart, logistics_mart)}
        ),
    }
    results = run_concurrently(store.spark, jobs).values()
    tables = {name: metadata for result in results for name, metadata in result.items()}
    output.publish(tables)

    log.info("executive summary: %s", output.read(HEADLINES).first().asDict())
    fit_stats = (
        output.read(f"{REPORTS}.{FORECAST}")
        .select("trend", "december_effect", "r2")
        .first()
    )
    log.info("forecast fit: %s", fit_stats.asDict() if fit_stats else "too few months")
    return sorted(
        name.removeprefix(f"{REPORTS}.") for name in tables if name != HEADLINES
    )


def volume_overview(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return row counts for the day dimension and each warehouse and mart fact table."""
    store = Store.at(spark, store_dir)
    ensure_marts(Sources(spark, source_dir), store)
    return count_table_rows(store)


def analysis_report_export(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Write the eleven standard reports as delimited text, then read them back for row counts.

    Reports are written under ``report_dir`` if given, otherwise to the store itself.
    """
    store = Store.at(spark, store_dir)
    output = Store(spark, report_dir) if report_dir else store
    ensure_marts(Sources(spark, source_dir), store)
    report_names = export_reports(store, output)
    return count_rows(
        {(name,): output.read(f"{REPORTS}.{name}") for name in report_names}, ["report"]
    )
