"""Ingest public data into the external layer: municipalities, exchange rates and country names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import require_unique
from starloom.operators.frames import union_by_name
from starloom.operators.states import get_earliest_rows
from starloom.session import materialize, run_concurrently
from starloom.sources.delimited import MUNICIPALITY_FILE, RATE_FILE, read_files
from starloom.sources.documents import parse_closing_bulletins, lookup_municipalities
from starloom.sources.formats import DELIMITED, read_delimited
from starloom.sources.schemas import BULLETINS, DOWNLOADS
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.warehouse.countries import build_country_map
from starloom.warehouse.localities import get_retail_cities
from starloom.warehouse.model import (
    BULLETINS_TABLE,
    COUNTRIES_TABLE,
    DAILY_RATES_TABLE,
    MUNICIPALITIES_TABLE,
    QUARANTINE,
)
from starloom.warehouse.rates import daily_rates, merge_bulletins, read_source_bulletins

BULLETIN_EXTRACT = "extracts.fx_bulletins"
MUNICIPALITY_EXTRACT = "extracts.municipalities"
FX_DOCUMENT_QUARANTINE = f"{QUARANTINE}.fx_documents"
MUNICIPALITY_DOCUMENT_QUARANTINE = f"{QUARANTINE}.municipality_documents"
MUNICIPALITY_LINE_QUARANTINE = f"{QUARANTINE}.municipality_lines"
FX_LINE_QUARANTINE = f"{QUARANTINE}.fx_lines"

MUNICIPALITY_SCHEMA = "municipality_code string, city string, state_code string, population int, population_year int"


def _publish_extract(
    store: Store,
    table_name: str,
    rows: DataFrame,
    quarantine_name: str,
    errors: DataFrame,
) -> None:
    """Publish a delimited extract together with its quarantine table."""
    jobs = {
        table_name: partial(store.write, table_name, rows, file_format=DELIMITED),
        quarantine_name: partial(store.write, quarantine_name, errors),
    }
    store.publish(run_concurrently(store.spark, jobs))


def extract_fx_bulletins(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the downloaded rate documents into a delimited file with one bulletin per day."""
    store = Store.at(spark, store_dir)
    bulletins, errors = parse_closing_bulletins(
        Sources(spark, source_dir).read(DOWNLOADS)
    )
    _publish_extract(
        store,
        BULLETIN_EXTRACT,
        bulletins.orderBy("rate_date"),
        FX_DOCUMENT_QUARANTINE,
        errors,
    )
    return store.read(BULLETIN_EXTRACT)


def extract_municipalities(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up every known city's code and population in the downloaded documents.

    Matched cities are written using the municipality file schema. Unmatched cities are
    quarantined along with unreadable documents, and appear in the result with nulls.
    """
    sources = Sources(spark, source_dir)
    store = Store.at(spark, store_dir)
    cities, parse_errors = lookup_municipalities(
        sources.read(DOWNLOADS), get_retail_cities(sources)
    )
    cities = materialize(cities)
    matched = (
        cities.where("municipality_code IS NOT NULL")
        .withColumn("state_code", F.coalesce("listed_state", "state_code"))
        .select(*(field.name for field in MUNICIPALITY_FILE.fields))
    )
    unmatched = cities.where("municipality_code IS NULL").selectExpr(
        "state_code AS subject", "'city_not_found' AS reason", "city AS detail"
    )
    _publish_extract(
        store,
        MUNICIPALITY_EXTRACT,
        matched,
        MUNICIPALITY_DOCUMENT_QUARANTINE,
        union_by_name([parse_errors, unmatched]),
    )
    return cities


def _build_municipality_tables(sources: Sources) -> dict[str, DataFrame]:
    municipalities, invalid_lines = read_files(
        sources.read(DOWNLOADS), MUNICIPALITY_FILE
    )
    return {
        MUNICIPALITIES_TABLE: municipalities,
        MUNICIPALITY_LINE_QUARANTINE: invalid_lines,
    }


def build_rate_tables(sources: Sources) -> dict[str, DataFrame]:
    """Return the source bulletins and the daily rates derived from them, keyed by table name."""
    bulletins = read_source_bulletins(sources)
    return {BULLETINS_TABLE: bulletins, DAILY_RATES_TABLE: daily_rates(bulletins)}


def read_stored_municipalities(store: Store) -> DataFrame | None:
    return store.read(MUNICIPALITIES_TABLE) if MUNICIPALITIES_TABLE in store else None


def _combine_bulletins(sources: Sources, store: Store) -> DataFrame:
    """Return stored bulletins, including corrections, plus source bulletins for all other days."""
    if BULLETINS_TABLE not in store:
        return read_source_bulletins(sources)
    return merge_bulletins(
        read_source_bulletins(sources), store.read(BULLETINS_TABLE)
    ).drop("outcome")


def _publish_rates(
    store: Store, bulletins: DataFrame, **extra_tables: DataFrame
) -> None:
    """Publish bulletins and recomputed daily rates in one commit to keep them consistent."""
    tables = store.write_all({BULLETINS_TABLE: bulletins, **extra_tables})
    rates_table = store.write(
        DAILY_RATES_TABLE, daily_rates(store.scan(tables[BULLETINS_TABLE]))
    )
    store.publish({**tables, DAILY_RATES_TABLE: rates_table})


def append_new_rates(sources: Sources, store: Store) -> None:
    """Add new source bulletins to the stored bulletins."""
    _publish_rates(store, _combine_bulletins(sources, store))


def municipality_file_read(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one row per official code from the municipality files and quarantine invalid lines."""
    store = Store.at(spark, store_dir)
    store.replace(_build_municipality_tables(Sources(spark, source_dir)))
    return store.read(MUNICIPALITIES_TABLE)


def fx_file_merge(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rate files into the stored bulletins and return the outcome for each day.

    The outcome is computed against the source bulletin, so a rerun returns the same result.
    """
    sources = Sources(spark, source_dir)
    store = Store.at(spark, store_dir)
    incoming, invalid_lines = read_files(sources.read(DOWNLOADS), RATE_FILE)
    merged = merge_bulletins(_combine_bulletins(sources, store), incoming).drop(
        "outcome"
    )
    _publish_rates(store, merged, **{FX_LINE_QUARANTINE: invalid_lines})
    return merge_bulletins(read_source_bulletins(sources), store.read(BULLETINS_TABLE))


def load_external(
    sources: Sources,
    store: Store,
    municipality_files: str | None = None,
    bulletin_files: str | None = None,
) -> None:
    """Replace all tables in the external layer.

    Municipalities and bulletins are read from the sources or, if paths are given, from delimited
    files that match the extract schemas.
    """
    if bulletin_files:
        bulletins = read_delimited(sources.spark, bulletin_files, BULLETINS.schema)
        require_unique(bulletins, BULLETINS.key, bulletin_files)
        sources = sources.substitute({BULLETINS: bulletins})
    if municipality_files:
        municipalities = read_delimited(
            sources.spark, municipality_files, MUNICIPALITY_SCHEMA
        )
        # Deduplicate by code: an extract has one row per spelling of the city in the street list.
        code_col, *attributes = municipalities.columns
        tables = {
            MUNICIPALITIES_TABLE: get_earliest_rows(
                municipalities, [code_col], attributes
            )
        }
    else:
        tables = _build_municipality_tables(sources)
    store.replace(
        {
            **tables,
            **build_rate_tables(sources),
            COUNTRIES_TABLE: build_country_map(sources.spark),
        }
    )


def summarise_external_tables(store: Store) -> DataFrame:
    """Return the row count and the range of a representative column per external dataset."""
    summary_cols = {
        MUNICIPALITIES_TABLE: "population",
        BULLETINS_TABLE: "rate_date",
        DAILY_RATES_TABLE: "rate_date",
    }
    return union_by_name(
        store.read(name).selectExpr(
            f"'{name.partition('.')[2]}' AS dataset",
            "count(*) AS row_count",
            f"min({column}) || ' a ' || max({column}) AS detail",
        )
        for name, column in summary_cols.items()
    )


def external_data_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    municipality_files: str | None = None,
    bulletin_files: str | None = None,
) -> DataFrame:
    """Load the external layer and return a summary of its tables."""
    store = Store.at(spark, store_dir)
    load_external(Sources(spark, source_dir), store, municipality_files, bulletin_files)
    return summarise_external_tables(store)
