"""Pre-load data quality checks on the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import (
    ForeignKey,
    check_foreign_keys,
    count_failures,
    find_duplicate_keys,
)
from starloom.operators.frames import literal_columns, count_rows, union_by_name
from starloom.operators.joins import lookup
from starloom.session import materialize
from starloom.sources.schemas import (
    ADDRESSES,
    EXPORT,
    EXPORT_LINES,
    EXPORT_MASTERS,
    EXPORT_ORDERS,
    PEOPLE,
    PRODUCTS,
    PURCHASE_LINES,
    RETAIL,
    RETAIL_LINES,
    RETAIL_SALES,
    STREETS,
)
from starloom.sources.tables import Sources
from starloom.warehouse import localities
from starloom.warehouse.calendar import in_calendar
from starloom.warehouse.derived import DerivedStar
from starloom.warehouse.localities import DESTINATION

# (child table, foreign key column, parent table, filter on the parent rows)
FOREIGN_KEYS = (
    (RETAIL_LINES, "id_venda", RETAIL_SALES, "true"),
    (RETAIL_LINES, "id_produto", PRODUCTS, f"origem = '{RETAIL}'"),
    (RETAIL_SALES, "id_pessoa", PEOPLE, "true"),
    (PURCHASE_LINES, "id_produto", PRODUCTS, f"origem = '{RETAIL}'"),
    (PURCHASE_LINES, "id_pessoa", PEOPLE, "true"),
    (ADDRESSES, "id_pessoa", PEOPLE, "true"),
    (ADDRESSES, "id_logradouro", STREETS, "true"),
    (EXPORT_LINES, "order_id", EXPORT_ORDERS, "true"),
    (EXPORT_LINES, "product_id", PRODUCTS, f"origem = '{EXPORT}'"),
    (EXPORT_ORDERS, "customer_id", EXPORT_MASTERS, "entity = 'customer'"),
    (EXPORT_ORDERS, "employee_id", EXPORT_MASTERS, "entity = 'employee'"),
    (EXPORT_ORDERS, "ship_via", EXPORT_MASTERS, "entity = 'shipper'"),
)

# Warehouse constraints on source columns: not null, maximum length and calendar range.
REQUIRED_COLUMNS = {
    RETAIL_SALES: ("data_venda",),
    RETAIL_LINES: ("quantidade", "vlr_unitario"),
    PURCHASE_LINES: ("data_pedido", "quantidade", "vlr_unitario"),
    EXPORT_ORDERS: ("order_date", "ship_country"),
    PRODUCTS: ("nome",),
}
MAX_LENGTHS = {
    EXPORT_ORDERS: {"ship_city": 255, "ship_region": 30},
    PRODUCTS: {"nome": 255},
    PEOPLE: {"nome": 255},
}
CALENDAR_COLUMNS = {
    RETAIL_SALES: ("data_venda", "data_faturamento"),
    PURCHASE_LINES: ("data_pedido", "data_entrada"),
    EXPORT_ORDERS: ("order_date", "shipped_date"),
}

UniqueKeyRules = Mapping[str, tuple[DataFrame, Sequence[str]]]


def check_referential_integrity(sources: Sources) -> DataFrame:
    """Report null and orphaned values for each foreign key in the source tables."""
    foreign_keys = [
        ForeignKey(
            child_table.name,
            sources.read(child_table),
            column,
            sources.read(parent_table).where(parent_filter),
            parent_table.key[-1],
        )
        for child_table, column, parent_table, parent_filter in FOREIGN_KEYS
    ]
    return check_foreign_keys(foreign_keys).drop("targets", "unused")


def check_row_constraints(sources: Sources) -> DataFrame:
    """Count violations of each not-null, length and calendar constraint in one scan per table."""
    count_dfs = []
    for table in {**REQUIRED_COLUMNS, **MAX_LENGTHS, **CALENDAR_COLUMNS}:
        failure_conditions = {}
        for column in REQUIRED_COLUMNS.get(table, ()):
            failure_conditions[f"not_null {table.name} {column}"] = f"{column} IS NULL"
        for column, max_length in MAX_LENGTHS.get(table, {}).items():
            failure_conditions[f"length {table.name} {column}"] = (
                f"length({column}) > {max_length}"
            )
        for column in CALENDAR_COLUMNS.get(table, ()):
            failure_conditions[f"calendar {table.name} {column}"] = (
                f"NOT {in_calendar(column)}"
            )
        count_dfs.append(count_failures(sources.read(table), failure_conditions))
    return union_by_name(count_dfs).selectExpr(
        "split_part(item, ' ', 1) AS rule_name",
        "split_part(item, ' ', 2) AS table_name",
        "split_part(item, ' ', 3) AS column_name",
        "checked",
        "failed",
    )


def build_unique_key_rules(sources: Sources) -> UniqueKeyRules:
    """Map each rule name to a DataFrame and the natural key that should be unique in it."""
    locality_key = ("state_code", "city", "neighbourhood")
    neighbourhoods_df = localities.build_neighbourhoods(
        sources, DerivedStar(sources).municipalities()
    )
    return {
        "sale_line": (sources.read(RETAIL_LINES), RETAIL_LINES.key),
        "order": (sources.read(EXPORT_ORDERS), EXPORT_ORDERS.key),
        "product_extract": (sources.read(PRODUCTS), (*PRODUCTS.key, "extracted_on")),
        "person_extract": (sources.read(PEOPLE), (*PEOPLE.key, "extracted_on")),
        "preferred_address": (
            sources.read(ADDRESSES).where("preferencial"),
            ("id_pessoa",),
        ),
        "locality": (neighbourhoods_df.select(*locality_key).fillna(""), locality_key),
    }


def find_unique_key_violations(rules: UniqueKeyRules) -> DataFrame:
    """Return each rule's duplicate keys as JSON, with their occurrence counts in ``copies``."""
    return union_by_name(
        find_duplicate_keys(df, key_columns).select(
            *literal_columns(rule_name=name),
            F.to_json(F.struct(*key_columns), {"ignoreNullFields": "false"}).alias(
                "key"
            ),
            "copies",
        )
        for name, (df, key_columns) in rules.items()
    )


def summarise_duplicates(rules: UniqueKeyRules, duplicates_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_unique_key_violations`` to one row per rule."""
    row_counts_df = count_rows(
        {(name,): df for name, (df, _) in rules.items()}, ["rule_name"]
    )
    return (
        union_by_name([row_counts_df, duplicates_df])
        .groupBy("rule_name")
        .agg(
            F.sum("row_count").alias("checked"),
            F.count("copies").alias("duplicated_keys"),
            F.expr("zeroifnull(sum(copies - 1)) AS excess_rows"),
            F.expr("coalesce(max(copies), least(sum(row_count), 1)) AS max_copies"),
        )
    )


def find_city_spelling_variants(sources: Sources) -> DataFrame:
    """Return all spellings of each destination city that has more than one."""
    spellings_df = materialize(
        localities.count_destination_spellings(sources)
        .groupBy(*DESTINATION, "spelling")
        .agg(F.sum("orders").alias("orders"))
    )
    ambiguous_df = localities.resolve_destination_names(spellings_df, sources).where(
        "has_variants"
    )
    return lookup(spellings_df, ambiguous_df, DESTINATION, "inner").selectExpr(
        *DESTINATION, "spelling", "city", "spelling = city AS is_canonical", "orders"
    )
