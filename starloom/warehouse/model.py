"""Table definitions and relationships for the warehouse and its marts.

Loads, marts and integrity tests are all driven by these declarations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

STAGING = "staging"
EXTERNAL = "ext"
WAREHOUSE = "dw"
QUARANTINE = "quarantine"
REPORTS = "reports"

MUNICIPALITIES_TABLE = f"{EXTERNAL}.municipalities"
BULLETINS_TABLE = f"{EXTERNAL}.fx_bulletins"
DAILY_RATES_TABLE = f"{EXTERNAL}.fx_daily"
COUNTRIES_TABLE = f"{EXTERNAL}.country_labels"


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose ``required`` attributes should never be null.

    A change in any ``tracked`` attribute creates a new version (SCD Type 2).
    """

    name: str
    table: str
    surrogate: str
    natural: tuple[str, ...]
    required: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that identify a row: the natural key, plus ``version`` for SCD Type 2."""
        return (*self.natural, "version") if self.tracked else self.natural

    @property
    def source_id(self) -> str:
        """The name of the column holding the member's source system id."""
        return f"{self.name}_id"

    @property
    def label(self) -> str:
        return f"{self.name}_name"


DAY = Dimension(
    "day", "dim_tempo", "date_key", ("date_key",), required=("calendar_date",)
)
LOCALITY = Dimension(
    "locality",
    "dim_localidade",
    "locality_sk",
    ("neighbourhood_id", "country", "region", "city_key"),
    required=("country",),
)
PRODUCT = Dimension(
    "product",
    "dim_produto",
    "product_sk",
    ("origin", "product_id"),
    required=(
        "origin",
        "product_name",
        "discontinued",
        "version",
        "valid_from",
        "is_current",
    ),
    tracked=("product_name", "category", "price", "discontinued"),
)
CUSTOMER = Dimension(
    "customer",
    "dim_cliente",
    "customer_sk",
    ("origin", "customer_id"),
    required=("origin", "version", "valid_from", "is_current"),
    tracked=("customer_name", "income_band"),
)
SUPPLIER = Dimension(
    "supplier",
    "dim_fornecedor",
    "supplier_sk",
    ("origin", "supplier_id"),
    required=("origin", "supplier_name"),
)
SELLER = Dimension("seller", "dim_vendedor", "seller_sk", ("seller_id",))
CARRIER = Dimension(
    "carrier",
    "dim_transportadora",
    "carrier_sk",
    ("carrier_id",),
    required=("carrier_name",),
)

# Dimensions loaded from the source systems; the date dimension is generated.
CONFORMED_DIMENSIONS = (LOCALITY, PRODUCT, CUSTOMER, SUPPLIER, SELLER, CARRIER)
VERSIONED_DIMENSIONS = (PRODUCT, CUSTOMER)


@dataclass(frozen=True)
class DimensionReference:
    """A foreign key from a fact to a dimension, nullable if ``optional``."""

    column: str
    dimension: Dimension
    optional: bool = False


@dataclass(frozen=True)
class Fact:
    """A fact table. ``grain`` identifies a row, and the ``required`` columns are never null.

    ``short_grain`` holds the SQL expressions for an equivalent unique key with fewer parts.
    """

    table: str
    surrogate: str
    grain: tuple[str, ...]
    links: tuple[DimensionReference, ...]
    main_measure: str
    required: tuple[str, ...]
    short_grain: tuple[str, ...] = ()

    @property
    def key_parts(self) -> tuple[str, ...]:
        """The expressions used to generate a row's surrogate key."""
        return self.short_grain or self.grain

    @property
    def day_key(self) -> str:
        """The foreign key column for the fact's primary date role."""
        return self.links[0].column

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        return tuple(dict.fromkeys(ref.dimension for ref in self.links))

    def roles(self, dimension: Dimension) -> list[str]:
        """Return the foreign key columns that reference ``dimension``."""
        return [ref.column for ref in self.links if ref.dimension == dimension]


SALES = Fact(
    "fato_vendas",
    "sale_sk",
    grain=("origin", "order_id", "line_id", "product_id"),
    links=(
        DimensionReference("sale_date_key", DAY),
        DimensionReference("invoice_date_key", DAY, optional=True),
        DimensionReference("product_sk", PRODUCT),
        DimensionReference("customer_sk", CUSTOMER),
        DimensionReference("locality_sk", LOCALITY, optional=True),
        DimensionReference("seller_sk", SELLER, optional=True),
    ),
    main_measure="net",
    required=(
        "order_id",
        "currency",
        "quantity",
        "unit_price",
        "gross",
        "discount",
        "net",
    ),
    # Only export lines, which have no line_id, need product_id to be unique.
    short_grain=("origin", "order_id", "coalesce(line_id, product_id)"),
)
PURCHASES = Fact(
    "fato_compras",
    "purchase_sk",
    grain=("line_id",),
    links=(
        DimensionReference("order_date_key", DAY),
        DimensionReference("entry_date_key", DAY, optional=True),
        DimensionReference("product_sk", PRODUCT),
        DimensionReference("supplier_sk", SUPPLIER, optional=True),
    ),
    main_measure="gross",
    required=("purchase_id", "quantity", "unit_cost", "gross"),
)
DELIVERIES = Fact(
    "fato_entregas",
    "delivery_sk",
    grain=("order_id",),
    links=(
        DimensionReference("order_date_key", DAY),
        DimensionReference("ship_date_key", DAY, optional=True),
        DimensionReference("customer_sk", CUSTOMER, optional=True),
        DimensionReference("locality_sk", LOCALITY, optional=True),
        DimensionReference("carrier_sk", CARRIER, optional=True),
    ),
    main_measure="freight",
    required=("order_id",),
)
FACTS = (SALES, PURCHASES, DELIVERIES)

# Customer PII, restricted to marts that analyse buying behaviour.
SENSITIVE_COLUMNS = (
    "masked_tax_id",
    "income_band",
    "birth_date",
    "sex",
    "marital_status",
)
NEIGHBOURHOOD_COLUMNS = ("neighbourhood_id", "neighbourhood", "city_zone", "postcode")


@dataclass(frozen=True)
class Mart:
    """A fact table and the dimension members it references, excluding ``withheld`` columns."""

    name: str
    fact: Fact
    withheld: Mapping[Dimension, tuple[str, ...]] = field(
        default_factory=dict, compare=False
    )

    @property
    def tables(self) -> tuple[Fact | Dimension, ...]:
        return (self.fact, *self.fact.dimensions)


SALES_MART = Mart("dm_vendas", SALES)
SUPPLY_MART = Mart("dm_suprimentos", PURCHASES)
LOGISTICS_MART = Mart(
    "dm_logistica",
    DELIVERIES,
    {CUSTOMER: SENSITIVE_COLUMNS, LOCALITY: NEIGHBOURHOOD_COLUMNS},
)
MARTS = (SALES_MART, SUPPLY_MART, LOGISTICS_MART)
