"""Standardise source system country labels to their Portuguese names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import map_values
from starloom.operators.frames import create_literal_df
from starloom.sources.schemas import EXPORT_MASTERS, EXPORT_ORDERS
from starloom.sources.tables import Sources

HOME_COUNTRY = "Brasil"

# Maps the export system's country labels to their Portuguese names.
COUNTRY_NAMES = {
    "Argentina": "Argentina",
    "Austria": "Áustria",
    "Belgium": "Bélgica",
    "Brazil": "Brasil",
    "Canada": "Canadá",
    "Denmark": "Dinamarca",
    "Finland": "Finlândia",
    "France": "França",
    "Germany": "Alemanha",
    "Ireland": "Irlanda",
    "Italy": "Itália",
    "Mexico": "México",
    "Norway": "Noruega",
    "Poland": "Polônia",
    "Portugal": "Portugal",
    "Spain": "Espanha",
    "Sweden": "Suécia",
    "Switzerland": "Suíça",
    "UK": "Reino Unido",
    "USA": "Estados Unidos",
    "Venezuela": "Venezuela",
}


def standardise_country(column: str) -> Column:
    """Map country labels to Portuguese names by exact match, leaving unmapped labels unchanged."""
    return map_values(column, COUNTRY_NAMES)


def build_country_map(spark: SparkSession) -> DataFrame:
    """Return the country label mapping as a DataFrame."""
    return create_literal_df(
        spark, COUNTRY_NAMES.items(), "source_label string, country string"
    )


def count_country_labels(sources: Sources) -> DataFrame:
    """Return each export system country label with its standardised name and occurrence count."""
    orders_df = sources.read(EXPORT_ORDERS).selectExpr("ship_country AS source_label")
    masters_df = sources.read(EXPORT_MASTERS).selectExpr("country AS source_label")
    counts_df = (
        orders_df.union(masters_df)
        .where("source_label IS NOT NULL")
        .groupBy("source_label")
        .count()
    )
    return counts_df.select(
        "source_label",
        standardise_country("source_label").alias("country"),
        F.col("source_label").isin(*COUNTRY_NAMES).alias("is_mapped"),
        F.col("count").alias("occurrences"),
    )
