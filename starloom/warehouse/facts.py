"""Transform and validate source lines and orders into facts with amounts in BRL.

Ad-hoc queries, full loads, monthly loads and streams share these builders, which read records
from ``sources`` and dimension members from ``star``. Packed lookup tables are applied after lines
are joined to orders, so their keys are never shuffled. All other lookups are applied before that
join, while lines and orders are still narrow, so no shuffle follows it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.money import (
    AMOUNT_TYPE,
    FLOAT_FRACTION_TYPE,
    FRACTION_TYPE,
    PRICE_TYPE,
    RATE_TYPE,
    convert_currency_sql,
    float_to_decimal,
    float_to_fraction,
)
from starloom.operators.directory import LookupTable
from starloom.operators.joins import join_parents, lookup
from starloom.session import run_concurrently
from starloom.sources.schemas import (
    EXPORT,
    EXPORT_LINES,
    PURCHASE_LINES,
    RETAIL,
    RETAIL_LINES,
    RETAIL_SALES,
)
from starloom.sources.tables import Sources
from starloom.warehouse.calendar import in_calendar
from starloom.warehouse.countries import HOME_COUNTRY
from starloom.warehouse.localities import (
    DESTINATION,
    get_latest_orders,
    preferred_addresses,
    with_destination,
)
from starloom.warehouse.model import (
    CARRIER,
    CUSTOMER,
    DELIVERIES,
    LOCALITY,
    PRODUCT,
    PURCHASES,
    SALES,
    SELLER,
    SUPPLIER,
    Dimension,
    Fact,
)
from starloom.warehouse.screening import (
    BAD_AMOUNT,
    BAD_DATE,
    NO_HEADER,
    NO_PARTY,
    NO_PRODUCT,
    NO_RATE,
    RowValidation,
)
from starloom.warehouse.star import Star

# Locality natural key expressions at city and neighbourhood grain.
_CITY_LOCALITY = ("bigint(NULL) AS neighbourhood_id", *DESTINATION)
_NEIGHBOURHOOD_LOCALITY = (
    "neighbourhood_id",
    f"if(neighbourhood_id IS NULL, NULL, '{HOME_COUNTRY}') AS country",
    "string(NULL) AS region",
    "string(NULL) AS city_key",
)


def _members(star: Star, dimension: Dimension, origin: str) -> LookupTable:
    """Build a ``known_<dimension>`` lookup; stored dimensions add the current surrogate key."""
    keys = star.current(dimension, origin).select(
        dimension.source_id, *star.surrogates(dimension)
    )
    return star.directory(keys, f"known_{dimension.name}")


def _join_orders(
    lines: DataFrame,
    product_lookup: LookupTable,
    orders: DataFrame,
    order_lookups: Sequence[LookupTable],
    line_key: str,
    has_duplicates: bool = False,
) -> DataFrame:
    """Join lines to their orders and apply the product and order-level dimension lookups."""
    if not product_lookup.is_packed:
        lines = product_lookup.attach(lines)
    for order_lookup in order_lookups:
        if not order_lookup.is_packed:
            orders = order_lookup.attach(orders)
    lines = join_parents(lines, orders, "order_id", line_key, has_duplicates)
    for lookup_table in (product_lookup, *order_lookups):
        if lookup_table.is_packed:
            lines = lookup_table.attach(lines)
    return lines


def _join_dimension(
    df: DataFrame, star: Star, dimension: Dimension, origin: str
) -> DataFrame:
    return _members(star, dimension, origin).attach(df)


def _locate(df: DataFrame, star: Star, join_keys: tuple[str, ...]) -> DataFrame:
    """Look up the locality surrogate key by ``join_keys``, if ``star`` has surrogate keys."""
    if not star.surrogates(LOCALITY):
        return df
    return lookup(
        df, star.current(LOCALITY).select(*join_keys, LOCALITY.surrogate), join_keys
    )


def _id_if_known_sql(dimension: Dimension) -> str:
    return f"if(known_{dimension.name}, {dimension.source_id}, NULL) AS {dimension.source_id}"


def _with_date_keys(df: DataFrame, star: Star, *date_cols: str) -> DataFrame:
    """Add a date key per column (null outside the calendar) and the ``well_dated`` validity flag.

    The first date is required; the others may be null.
    """
    required, *optional = date_cols
    in_range = {col: in_calendar(col, *star.span) for col in date_cols}
    conditions = [
        in_range[required],
        *(f"({col} IS NULL OR {in_range[col]})" for col in optional),
    ]
    keys = {
        f"{col}_key": F.when(F.expr(in_range[col]), date_key(col)) for col in date_cols
    }
    return df.withColumns({**keys, "well_dated": F.expr(" AND ".join(conditions))})


def _with_local_amounts(lines: DataFrame) -> DataFrame:
    """Add amounts for BRL prices. Gross uses the unrounded price, which may include half cents."""
    return lines.selectExpr(
        "*",
        f"cast(source_price AS {PRICE_TYPE}) AS unit_price",
        f"try_cast(quantity * source_price AS {AMOUNT_TYPE}) AS gross",
    )


def _with_converted_amounts(lines: DataFrame) -> DataFrame:
    """Add BRL amounts for USD prices, rounding to cents at each step so they reconcile exactly."""
    return (
        lines.selectExpr(
            "*",
            f"{convert_currency_sql('rate', PRICE_TYPE)} AS unit_price",
            f"try_cast(exact_discount AS {FRACTION_TYPE}) AS discount_pct",
        )
        .selectExpr("*", f"try_cast(quantity * unit_price AS {AMOUNT_TYPE}) AS gross")
        .selectExpr(
            "*", f"try_cast(gross * exact_discount AS {AMOUNT_TYPE}) AS discount"
        )
        .selectExpr("*", f"try_cast(gross - discount AS {AMOUNT_TYPE}) AS net")
    )


def _read_retail_headers(sources: Sources) -> DataFrame:
    return sources.read(RETAIL_SALES).selectExpr(
        "id_venda AS order_id",
        "id_pessoa AS customer_id",
        "data_venda AS sale_date",
        "data_faturamento AS invoice_date",
        "loaded_at AS header_loaded_at",
        "true AS has_header",
    )


def _build_customer_locality_lookup(sources: Sources, star: Star) -> LookupTable:
    """Build a lookup from retail customer to the locality key of their preferred address."""
    addresses = preferred_addresses(sources).selectExpr(
        "person_id AS customer_id", "neighbourhood_id"
    )
    customer_localities = _locate(addresses, star, ("neighbourhood_id",))
    key_cols = star.surrogates(LOCALITY) or ["neighbourhood_id"]
    return star.directory(
        customer_localities.select("customer_id", *key_cols), "has_home"
    )


def retail_sales(sources: Sources, star: Star) -> RowValidation:
    """Deduplicate and validate retail sale lines, adding the preferred address's locality."""
    # Keep correlated columns adjacent for better shuffle compression.
    lines = sources.read(RETAIL_LINES).selectExpr(
        "id_produto AS product_id",
        "vlr_unitario AS source_price",
        "quantidade AS quantity",
        "id_itemvenda AS line_id",
        "id_venda AS order_id",
        "loaded_at",
    )
    order_lookups = [
        _members(star, CUSTOMER, RETAIL),
        _build_customer_locality_lookup(sources, star),
    ]
    product_lookup = _members(star, PRODUCT, RETAIL)
    headers = _read_retail_headers(sources)
    has_duplicates = sources.has_copies(RETAIL_LINES)
    lines = _join_orders(
        lines, product_lookup, headers, order_lookups, "line_id", has_duplicates
    )
    return RowValidation(
        "retail",
        _with_date_keys(_with_local_amounts(lines), star, "sale_date", "invoice_date"),
        rules={
            NO_HEADER: "has_header",
            BAD_DATE: "well_dated",
            NO_PARTY: "known_customer",
            NO_PRODUCT: "known_product",
            BAD_AMOUNT: "gross IS NOT NULL",
        },
        columns=[
            "line_id",
            f"'{RETAIL}' AS origin",
            "order_id",
            "sale_date_key",
            "invoice_date_key",
            "customer_id",
            "product_id",
            *star.surrogates(CUSTOMER, PRODUCT),
            *(star.surrogates(LOCALITY) or _NEIGHBOURHOOD_LOCALITY),
            "'BRL' AS currency",
            f"cast(NULL AS {RATE_TYPE}) AS rate",
            "quantity",
            "unit_price",
            f"cast(0 AS {FRACTION_TYPE}) AS discount_pct",
            "gross",
            f"cast(0 AS {AMOUNT_TYPE}) AS discount",
            "gross AS net",
        ],
        record_id="line_id",
        source_values=[
            "order_id",
            "customer_id",
            "sale_date",
            "invoice_date",
            "quantity",
            "source_price",
            "loaded_at",
        ],
    )


def rejects_to_source_lines(rejects: DataFrame) -> DataFrame:
    """Convert rejected retail lines back to their source schema for revalidation."""
    schema = "order_id bigint, quantity int, source_price decimal(12,3), loaded_at timestamp_ntz"
    return rejects.withColumn("line", F.from_json("source_values", schema)).selectExpr(
        "record_id AS id_itemvenda",
        "line.order_id AS id_venda",
        "product_id AS id_produto",
        "line.quantity AS quantidade",
        "line.source_price AS vlr_unitario",
        "line.loaded_at AS loaded_at",
    )


def _read_export_orders(sources: Sources) -> DataFrame:
    """Read the latest record of each export order, with its destination key."""
    return with_destination(get_latest_orders(sources)).selectExpr(
        "order_id",
        "loaded_at",
        "customer_id",
        "employee_id AS seller_id",
        "ship_via AS carrier_id",
        "order_date",
        "shipped_date AS ship_date",
        "freight AS source_freight",
        *DESTINATION,
        "true AS has_header",
    )


def _enrich_orders(orders: DataFrame, star: Star) -> DataFrame:
    """Add date keys, the locality key and the order date's buy rate to export orders."""
    # At most one row per calendar day, so this is safe to broadcast.
    rates = star.daily_rates().where(in_calendar("rate_date", *star.span))
    rates = F.broadcast(rates.selectExpr("rate_date AS order_date", "buy_rate AS rate"))
    orders = _with_date_keys(orders, star, "order_date", "ship_date")
    orders = orders.join(rates, "order_date", "left")
    return _locate(orders, star, DESTINATION)


def export_sales(sources: Sources, star: Star) -> RowValidation:
    """Convert export order lines to BRL and validate them, keeping the applied rate for audits."""
    lines = sources.read(EXPORT_LINES).selectExpr(
        "order_id",
        "product_id",
        "int(quantity) AS quantity",
        "unit_price AS source_price",
        "discount AS source_discount",
    )
    # Convert before the shuffle. After it, Catalyst would inline the conversion into every
    # rule, and the generated method would grow too large for the JVM to compile.
    exact_discount = float_to_decimal("source_discount", FLOAT_FRACTION_TYPE)
    lines = lines.withColumns(
        {**float_to_fraction("source_price"), "exact_discount": exact_discount}
    )
    orders = _enrich_orders(_read_export_orders(sources), star)
    order_lookups = [
        _members(star, dimension, EXPORT) for dimension in (CUSTOMER, SELLER)
    ]
    lines = _join_orders(
        lines, _members(star, PRODUCT, EXPORT), orders, order_lookups, "product_id"
    )
    return RowValidation(
        "export",
        _with_converted_amounts(lines),
        rules={
            NO_HEADER: "has_header",
            BAD_DATE: "well_dated",
            NO_RATE: "rate IS NOT NULL",
            NO_PARTY: "known_customer",
            NO_PRODUCT: "known_product",
            BAD_AMOUNT: "net IS NOT NULL AND discount_pct IS NOT NULL",
        },
        columns=[
            "order_id",
            "product_id",
            f"'{EXPORT}' AS origin",
            "order_date_key AS sale_date_key",
            "ship_date_key AS invoice_date_key",
            "customer_id",
            _id_if_known_sql(SELLER),
            *star.surrogates(CUSTOMER, PRODUCT, SELLER),
            *(star.surrogates(LOCALITY) or _CITY_LOCALITY),
            "'USD' AS currency",
            "rate",
            "quantity",
            "unit_price",
            "discount_pct",
            "gross",
            "discount",
            "net",
        ],
        record_id="order_id",
        source_values=[
            "customer_id",
            "order_date",
            "ship_date",
            "quantity",
            "source_price",
            "source_discount",
        ],
    )


def purchases(sources: Sources, star: Star) -> RowValidation:
    """Build and validate retail purchase lines with their order and entry date keys."""
    lines = sources.read(PURCHASE_LINES).selectExpr(
        "id_itemcompra AS line_id",
        "id_compra AS purchase_id",
        "id_pessoa AS supplier_id",
        "id_produto AS product_id",
        "data_pedido AS order_date",
        "data_entrada AS entry_date",
        "quantidade AS quantity",
        "vlr_unitario AS source_price",
    )
    lines = _with_date_keys(
        _with_local_amounts(lines), star, "order_date", "entry_date"
    )
    return RowValidation(
        "purchases",
        _join_dimension(
            _join_dimension(lines, star, SUPPLIER, RETAIL), star, PRODUCT, RETAIL
        ),
        rules={
            NO_HEADER: "purchase_id IS NOT NULL",
            BAD_DATE: "well_dated",
            NO_PARTY: "known_supplier",
            NO_PRODUCT: "known_product",
            BAD_AMOUNT: "gross IS NOT NULL",
        },
        columns=[
            "line_id",
            "purchase_id",
            f"'{RETAIL}' AS origin",
            "order_date_key",
            "entry_date_key",
            "product_id",
            "supplier_id",
            *star.surrogates(PRODUCT, SUPPLIER),
            "quantity",
            "unit_price AS unit_cost",
            "gross",
        ],
        record_id="line_id",
        source_values=[
            "purchase_id",
            "supplier_id",
            "order_date",
            "entry_date",
            "quantity",
            "source_price",
        ],
    )


def deliveries(sources: Sources, star: Star) -> RowValidation:
    """Build and validate one row per export order; line grain would double-count freight."""
    item_counts = (
        sources.read(EXPORT_LINES)
        .groupBy("order_id")
        .agg(F.expr("int(count(*)) AS item_count"))
    )
    # Both sides are still partitioned by order here, so the join needs no shuffle.
    orders = _read_export_orders(sources).join(item_counts, "order_id", "left")
    orders = _join_dimension(
        _join_dimension(_enrich_orders(orders, star), star, CUSTOMER, EXPORT),
        star,
        CARRIER,
        EXPORT,
    )
    orders = orders.withColumns(float_to_fraction("source_freight"))
    return RowValidation(
        "deliveries",
        orders,
        rules={BAD_DATE: "well_dated", NO_RATE: "rate IS NOT NULL"},
        columns=[
            "order_id",
            f"'{EXPORT}' AS origin",
            "order_date_key",
            "ship_date_key",
            _id_if_known_sql(CUSTOMER),
            _id_if_known_sql(CARRIER),
            *star.surrogates(CUSTOMER, CARRIER),
            *(star.surrogates(LOCALITY) or _CITY_LOCALITY),
            f"{convert_currency_sql('rate', AMOUNT_TYPE)} AS freight",
            "item_count",
            "datediff(ship_date, order_date) AS lead_days",
        ],
        record_id="order_id",
        source_values=[
            "customer_id",
            "carrier_id",
            "order_date",
            "ship_date",
            "source_freight",
        ],
    )


@dataclass(frozen=True)
class Feed:
    """One source system's input to a fact table; ``key`` uniquely identifies its records."""

    name: str
    fact: Fact
    origin: str
    key: tuple[str, ...]
    screen: Callable[[Sources, Star], RowValidation]


FEEDS = (
    Feed("export", SALES, EXPORT, ("order_id", "product_id"), export_sales),
    Feed("retail", SALES, RETAIL, ("line_id",), retail_sales),
    Feed("purchases", PURCHASES, RETAIL, ("line_id",), purchases),
    Feed("deliveries", DELIVERIES, EXPORT, ("order_id",), deliveries),
)


def build_validations(
    sources: Sources, star: Star, facts: Iterable[Fact], origin: str | None = None
) -> list[RowValidation]:
    """Build a validation per feed of ``facts`` concurrently, optionally filtered by ``origin``."""
    jobs = {
        feed: partial(feed.screen, sources, star)
        for fact in facts
        for feed in FEEDS
        if feed.fact == fact and origin in (None, feed.origin)
    }
    return list(run_concurrently(sources.spark, jobs).values())


def prefilter_invalid_rows(sources: Sources, star: Star) -> Sources:
    """Push filters down to the source scans to drop rows that are invalid regardless of joins.

    The resulting facts are unchanged, so this is safe whenever quarantined rows are not needed.
    """
    not_null_filter = (
        "id_produto IS NOT NULL AND quantidade IS NOT NULL AND vlr_unitario IS NOT NULL"
    )
    return sources.where(
        {
            RETAIL_SALES: in_calendar("data_venda", *star.span),
            RETAIL_LINES: f"id_venda IS NOT NULL AND {not_null_filter}",
            PURCHASE_LINES: f"{in_calendar('data_pedido', *star.span)} AND {not_null_filter}",
            EXPORT_LINES: "discount > -10F AND discount < 10F",
        }
    )
