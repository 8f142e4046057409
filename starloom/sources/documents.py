"""Flatten downloaded nested JSON documents into tables.

Arrays are declared with variant elements. This preserves each value's JSON type and lets a
malformed element be skipped on its own; a fixed struct schema would invalidate the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import strict_date
from starloom.functions.money import RATE_TYPE
from starloom.functions.text import small_integer
from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup
from starloom.operators.states import get_earliest_rows, get_latest_rows
from starloom.sources.delimited import ParseResult

BULLETIN_DOCUMENT_SCHEMA = "struct<value: array<variant>>"
LIST_DOCUMENT_SCHEMA = "array<variant>"
POPULATION_SERIES_SCHEMA = "map<string, string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_TYPE_PATTERN = "BIGINT|DOUBLE|DECIMAL.*"


def _parse_documents(
    downloads_df: DataFrame, kind: str, schema: str, opening_char: str
) -> DataFrame:
    """Filter downloads by ``kind`` and add a parsed ``document`` column, null if malformed.

    The extra checks are needed because ``from_json`` ignores text after the first value and wraps
    a single object in an array.
    """
    is_single_value = F.expr("json_array_length('[' || body || ',0]') = 2")
    is_well_formed = F.col("body").rlike(rf"\A\s*\{opening_char}") & is_single_value
    parsed = F.when(is_well_formed, F.from_json("body", schema, _STRICT_JSON_OPTIONS))
    return downloads_df.where(F.col("kind") == kind).withColumn("document", parsed)


def _extract_typed_value(
    variant_column: str, path: str, type_pattern: str, result_type: str
) -> Column:
    """Extract the value at ``path`` and cast it to ``result_type``.

    Return null if its variant type does not match ``type_pattern`` or the cast fails.
    """
    value_expr = f"try_variant_get({variant_column}, '{path}')"
    return F.expr(
        f"if(schema_of_variant({value_expr}) RLIKE '^({type_pattern})$', "
        f"try_cast({value_expr} AS {result_type}), NULL)"
    )


def _find_malformed_documents(
    documents_df: DataFrame, content_column: str
) -> DataFrame:
    return documents_df.where(f"{content_column} IS NULL").selectExpr(
        "file_id", "subject", "'unreadable_body' AS reason"
    )


def parse_closing_bulletins(downloads_df: DataFrame) -> ParseResult:
    """Return the latest valid exchange rate bulletin per day, by file ID then array position."""
    documents_df = _parse_documents(
        downloads_df, "fx_json", BULLETIN_DOCUMENT_SCHEMA, "{"
    )
    published_at = _extract_typed_value(
        "bulletin", "$.dataHoraCotacao", "STRING", "string"
    )
    bulletins_df = documents_df.selectExpr(
        "file_id", "subject", "posexplode(document.value) AS (position, bulletin)"
    ).withColumns(
        {
            "rate_date": strict_date(F.substring_index(published_at, " ", 1)),
            "buy_rate": _extract_typed_value(
                "bulletin", "$.cotacaoCompra", _NUMERIC_TYPE_PATTERN, RATE_TYPE
            ),
            "sell_rate": _extract_typed_value(
                "bulletin", "$.cotacaoVenda", _NUMERIC_TYPE_PATTERN, RATE_TYPE
            ),
        }
    )
    is_valid = F.expr(
        "rate_date IS NOT NULL AND buy_rate IS NOT NULL AND sell_rate IS NOT NULL"
    )
    order_columns = ["file_id", "position"]
    valid_df = bulletins_df.where(is_valid).select(
        "rate_date", "buy_rate", "sell_rate", *order_columns
    )
    rejected_df = bulletins_df.where(~is_valid).selectExpr(
        "file_id",
        "subject",
        "if(rate_date IS NULL, 'bad_date', 'bad_rate') AS reason",
        "to_json(bulletin) AS detail",
    )
    return ParseResult(
        get_latest_rows(valid_df, ["rate_date"], order_columns).drop(*order_columns),
        union_by_name(
            [_find_malformed_documents(documents_df, "document.value"), rejected_df]
        ),
    )


def _select_latest_valid(documents_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the well-formed document with the highest file ID per subject."""
    valid_df = documents_df.where("document IS NOT NULL").select(
        "subject", "file_id", *columns
    )
    return get_latest_rows(valid_df, ["subject"], ["file_id"]).drop("file_id")


def _parse_municipalities(documents_df: DataFrame) -> DataFrame:
    """Parse municipalities and deduplicate by state and lowercase name, keeping the lowest ID."""
    municipalities_df = (
        _select_latest_valid(documents_df, "document")
        .selectExpr("subject AS state_code", "explode(document) AS place")
        .select(
            "state_code",
            F.lower(_extract_typed_value("place", "$.nome", "STRING", "string")).alias(
                "name"
            ),
            _extract_typed_value("place", "$.id", "BIGINT", "bigint").alias("code"),
            _extract_typed_value(
                "place", "$.microrregiao.mesorregiao.UF.sigla", "STRING", "string"
            ).alias("listed_state"),
        )
    )
    return get_earliest_rows(
        municipalities_df.where("code IS NOT NULL"), ["state_code", "name"], ["code"]
    ).selectExpr(
        "state_code", "name", "string(code) AS municipality_code", "listed_state"
    )


def _parse_populations(documents_df: DataFrame) -> DataFrame:
    """Return the first entry of each municipality's population series.

    The series is parsed as a map to preserve entry order; a variant would sort its keys.
    """
    series_json = F.get_json_object("body", "$[0].resultados[0].series[0].serie")
    first_entry = F.get(
        F.map_entries(F.from_json(series_json, POPULATION_SERIES_SCHEMA)), 0
    )
    return _select_latest_valid(documents_df, first_entry.alias("entry")).select(
        F.col("subject").alias("municipality_code"),
        small_integer(F.col("entry.value")).alias("population"),
        small_integer(F.col("entry.key")).alias("population_year"),
    )


def lookup_municipalities(downloads_df: DataFrame, cities_df: DataFrame) -> ParseResult:
    """Look up the municipality code and population for each distinct ``state_code`` and ``city``.

    Unmatched cities get nulls. Malformed documents are returned in ``problems``.
    """
    municipality_docs_df = _parse_documents(
        downloads_df, "places_json", LIST_DOCUMENT_SCHEMA, "["
    )
    population_docs_df = _parse_documents(
        downloads_df, "population_json", LIST_DOCUMENT_SCHEMA, "["
    )
    normalised_df = cities_df.withColumn("name", F.lower("city"))
    with_codes_df = lookup(
        normalised_df,
        _parse_municipalities(municipality_docs_df),
        ["state_code", "name"],
    ).drop("name")
    return ParseResult(
        lookup(
            with_codes_df, _parse_populations(population_docs_df), "municipality_code"
        ),
        union_by_name(
            [
                _find_malformed_documents(municipality_docs_df, "document"),
                _find_malformed_documents(population_docs_df, "document"),
            ]
        ),
    )
