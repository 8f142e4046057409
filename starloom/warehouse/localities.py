"""Build the locality dimension from retail neighbourhoods and export destination cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalize_text
from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup
from starloom.operators.states import get_earliest_rows, get_latest_rows_by_sort
from starloom.sources.schemas import ADDRESSES, EXPORT_MASTERS, EXPORT_ORDERS, STREETS
from starloom.sources.tables import Sources
from starloom.warehouse.countries import HOME_COUNTRY, standardise_country

DESTINATION = ("country", "region", "city_key")
MUNICIPALITY_ATTRIBUTES = ("municipality_code", "population", "population_year")
REGIONAL_ATTRIBUTES = {"state_code", "state_name", *MUNICIPALITY_ATTRIBUTES}


def preferred_addresses(sources: Sources) -> DataFrame:
    """Return each person's preferred address on a known street, breaking ties by lowest id."""
    preferred = (
        sources.read(ADDRESSES)
        .where("preferencial AND id_pessoa IS NOT NULL")
        .selectExpr(
            "id_pessoa AS person_id", "id_endereco AS address_id", "id_logradouro"
        )
    )
    streets = sources.read(STREETS).selectExpr(
        "id_logradouro",
        "id_bairro AS neighbourhood_id",
        "nome_cidade AS city",
        "sigla AS state_code",
    )
    candidates = lookup(preferred, streets, "id_logradouro", "inner").drop(
        "id_logradouro"
    )
    return get_earliest_rows(
        candidates, ["person_id"], ["address_id"], F.count("*").alias("candidates")
    )


def get_retail_cities(sources: Sources) -> DataFrame:
    """Return the distinct cities in the retail system's streets table."""
    cities = sources.read(STREETS).selectExpr(
        "sigla AS state_code", "nome_cidade AS city"
    )
    return cities.where("state_code IS NOT NULL AND city IS NOT NULL").distinct()


def build_neighbourhoods(sources: Sources, municipalities: DataFrame) -> DataFrame:
    """Build one locality per neighbourhood, joining municipality data on exact city and state."""
    streets = sources.read(STREETS).selectExpr(
        "id_bairro AS neighbourhood_id",
        "nome_bairro AS neighbourhood",
        "regiao_cidade AS city_zone",
        "nome_cidade AS city",
        "sigla AS state_code",
        "nome_estado AS state_name",
        "id_logradouro",
        "cep",
    )
    members = (
        get_earliest_rows(
            streets,
            ["neighbourhood_id"],
            ["id_logradouro"],
            F.min("cep").alias("postcode"),
        )
        .drop("id_logradouro", "cep")
        .withColumn("country", F.lit(HOME_COUNTRY))
    )
    join_keys = ["city", "state_code"]
    return lookup(
        members,
        get_earliest_rows(municipalities, join_keys, ["municipality_code"]),
        join_keys,
    )


def get_latest_orders(sources: Sources) -> DataFrame:
    """Return the latest record for each export order."""
    return get_latest_rows_by_sort(
        sources.read(EXPORT_ORDERS), ["order_id"], "loaded_at"
    )


def with_destination(orders: DataFrame) -> DataFrame:
    """Add the destination natural key columns, all null if the city or country is missing."""
    is_complete = F.expr("ship_city IS NOT NULL AND ship_country IS NOT NULL")
    return orders.withColumns(
        {
            "country": F.when(is_complete, standardise_country("ship_country")),
            "region": F.when(is_complete, F.expr("coalesce(ship_region, '')")),
            "city_key": F.when(is_complete, normalize_text("ship_city")),
        }
    )


def count_destination_spellings(sources: Sources) -> DataFrame:
    """Count ``orders`` per destination spelling, grouping first to normalize only distinct values.

    A ``spelling`` appears more than once if its country or missing region has several raw forms.
    """
    spelling_counts = (
        get_latest_orders(sources)
        .where("ship_city IS NOT NULL AND ship_country IS NOT NULL")
        .groupBy("ship_country", "ship_region", "ship_city")
        .agg(F.count("*").alias("orders"))
    )
    return with_destination(spelling_counts).selectExpr(
        *DESTINATION, "ship_city AS spelling", "orders"
    )


def _with_domestic_destination_key(cities: DataFrame) -> DataFrame:
    """Add the natural key used by export destinations to Brazilian cities."""
    return cities.withColumns(
        {
            "country": F.lit(HOME_COUNTRY),
            "region": F.col("state_code"),
            "city_key": normalize_text("city"),
        }
    )


def resolve_destination_names(spellings: DataFrame, sources: Sources) -> DataFrame:
    """Resolve each destination's ``city`` to its retail name, or the spelling that sorts first."""
    members = spellings.groupBy(*DESTINATION).agg(
        F.min("spelling").alias("spelling"),
        F.expr("min(spelling) < max(spelling) AS has_variants"),
    )
    retail_names = (
        _with_domestic_destination_key(get_retail_cities(sources))
        .groupBy(*DESTINATION)
        .agg(F.min("city").alias("city"))
    )
    return members.join(retail_names, list(DESTINATION), "left").selectExpr(
        *DESTINATION, "coalesce(city, spelling) AS city", "has_variants"
    )


def _with_state_and_municipality(
    cities: DataFrame, sources: Sources, municipalities: DataFrame
) -> DataFrame:
    """Add state and municipality attributes, preferring retail state names for Brazilian cities."""
    domestic_states = (
        sources.read(STREETS)
        .groupBy(F.col("sigla").alias("region"))
        .agg(F.min("nome_estado").alias("home_state"))
    )
    export_states = (
        sources.read(EXPORT_MASTERS)
        .where("entity = 'state'")
        .groupBy(F.col("region_code").alias("region"))
        .agg(F.min("master_name").alias("export_state"))
    )
    municipality_lookup = get_earliest_rows(
        _with_domestic_destination_key(municipalities).select(
            *DESTINATION, *MUNICIPALITY_ATTRIBUTES
        ),
        DESTINATION,
        ["municipality_code"],
    )
    members = lookup(cities, municipality_lookup, DESTINATION)
    members = lookup(
        lookup(members, domestic_states, "region"), export_states, "region"
    )
    return members.selectExpr(
        *cities.columns,
        "nullif(region, '') AS state_code",
        f"coalesce(if(country = '{HOME_COUNTRY}', home_state, NULL), export_state) AS state_name",
        *MUNICIPALITY_ATTRIBUTES,
    )


def build_destinations(sources: Sources, municipalities: DataFrame) -> DataFrame:
    """Build one locality per export destination."""
    cities = resolve_destination_names(
        count_destination_spellings(sources), sources
    ).drop("has_variants")
    return _with_state_and_municipality(cities, sources, municipalities)


def build_locality_members(sources: Sources, municipalities: DataFrame) -> DataFrame:
    """Union both locality grains, conformed on ``country``, ``state_code`` and ``city``."""
    return union_by_name(
        [
            build_neighbourhoods(sources, municipalities),
            build_destinations(sources, municipalities),
        ]
    )


def with_regional_attributes(
    df: DataFrame,
    sources: Sources,
    municipalities: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Add the requested ``REGIONAL_ATTRIBUTES``, dropping rows with no locality natural key.

    Unlike joining the full dimension, this avoids a second scan of the orders.
    """
    keyed_df = df.where("country IS NOT NULL")
    neighbourhoods = build_neighbourhoods(sources, municipalities).selectExpr(
        "neighbourhood_id", *(f"{name} AS own_{name}" for name in attributes)
    )
    with_city_attributes = _with_state_and_municipality(
        keyed_df, sources, municipalities
    )
    enriched_df = lookup(with_city_attributes, neighbourhoods, "neighbourhood_id")
    return enriched_df.selectExpr(
        *df.columns, *(f"coalesce(own_{a}, {a}) AS {a}" for a in attributes)
    )
