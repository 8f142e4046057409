"""Build conformed dimension members from the dated master data extracts of both source systems.

Each builder takes a ``pick`` function that selects a member's extracts: the earliest for an
initial load, the latest for a snapshot, or all of them for a history. Filters and transformations
run after selection, so the selected row determines whether, for example, a person is a customer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import PRICE_TYPE
from starloom.functions.text import bucketize, mask
from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup
from starloom.operators.states import get_earliest_rows, get_latest_rows
from starloom.sources.schemas import EXPORT, EXPORT_MASTERS, PEOPLE, PRODUCTS, RETAIL
from starloom.sources.tables import Sources
from starloom.warehouse.countries import HOME_COUNTRY, standardise_country
from starloom.warehouse.localities import preferred_addresses
from starloom.warehouse.model import CARRIER, CUSTOMER, PRODUCT, SELLER, SUPPLIER

EXTRACTED_ON = "extracted_on"

# Person type codes (tipo_pessoa) in the retail system.
PRIVATE_PERSON = 1
COMPANY = 2
RETAIL_SUPPLIER = 3

# A masked tax id is this prefix followed by the last two characters of the original.
TAX_ID_MASK = "***.***.***-"
TAX_ID_VISIBLE = 2

# Income bands by inclusive upper bound in BRL; a null income is treated as 0.
INCOME_BANDS = (
    (0, "Não informado"),
    (3000, "Até R$ 3 mil"),
    (7500, "R$ 3 a 7,5 mil"),
    (15000, "R$ 7,5 a 15 mil"),
)
TOP_INCOME_BAND = "Acima de R$ 15 mil"

ExtractSelector = Callable[[DataFrame, Sequence[str]], DataFrame]


def first_extract(extracts: DataFrame, key: Sequence[str]) -> DataFrame:
    return get_earliest_rows(extracts, key, [EXTRACTED_ON])


def get_latest_extract(extracts: DataFrame, key: Sequence[str]) -> DataFrame:
    return get_latest_rows(extracts, key, [EXTRACTED_ON])


def every_extract(extracts: DataFrame, key: Sequence[str]) -> DataFrame:
    return extracts


def _read_export_members(
    sources: Sources, entity: str, pick: ExtractSelector
) -> DataFrame:
    members = pick(
        sources.read(EXPORT_MASTERS).where(f"entity = '{entity}'"), ["master_id"]
    )
    return members.withColumn("country", standardise_country("country"))


def products(sources: Sources, pick: ExtractSelector = first_extract) -> DataFrame:
    """Return both catalogues in source currency, excluding retail products with no category."""
    return (
        pick(sources.read(PRODUCTS), PRODUCTS.key)
        .where(f"origem <> '{RETAIL}' OR categoria IS NOT NULL")
        .selectExpr(
            "origem AS origin",
            "id_produto AS product_id",
            "nome AS product_name",
            "categoria AS category",
            f"cast(preco AS {PRICE_TYPE}) AS price",
            f"origem <> '{RETAIL}' AND (descontinuado <> 0) IS TRUE AS discontinued",
            EXTRACTED_ON,
        )
    )


def retail_customers(
    sources: Sources, pick: ExtractSelector = first_extract
) -> DataFrame:
    """Return individual and company customers, masking tax ids and banding incomes for privacy."""
    people = pick(sources.read(PEOPLE), PEOPLE.key)
    masked = people.where(f"tipo_pessoa IN ({PRIVATE_PERSON}, {COMPANY})").withColumns(
        {
            "cpf_cnpj": mask("cpf_cnpj", TAX_ID_MASK, TAX_ID_VISIBLE),
            "renda": bucketize(F.zeroifnull("renda"), INCOME_BANDS, TOP_INCOME_BAND),
        }
    )
    return masked.selectExpr(
        f"'{RETAIL}' AS origin",
        "id_pessoa AS customer_id",
        "nome AS customer_name",
        "cpf_cnpj AS masked_tax_id",
        "tipo_pessoa AS person_type",
        "sexo AS sex",
        "estado_civil AS marital_status",
        f"if(tipo_pessoa = {PRIVATE_PERSON}, renda, NULL) AS income_band",
        "data_nascimento AS birth_date",
        f"'{HOME_COUNTRY}' AS country",
        EXTRACTED_ON,
    )


def export_customers(
    sources: Sources, pick: ExtractSelector = first_extract
) -> DataFrame:
    """Return the export system's customers, which have no personal attributes."""
    return _read_export_members(sources, "customer", pick).selectExpr(
        f"'{EXPORT}' AS origin",
        "master_id AS customer_id",
        "master_name AS customer_name",
        "country",
        EXTRACTED_ON,
    )


def customers(sources: Sources, pick: ExtractSelector = first_extract) -> DataFrame:
    """Return the union of retail and export customers."""
    return union_by_name(
        [retail_customers(sources, pick), export_customers(sources, pick)]
    )


def suppliers(sources: Sources, pick: ExtractSelector = first_extract) -> DataFrame:
    """Return suppliers from both systems, taking retail cities from the preferred address."""
    people = pick(sources.read(PEOPLE), PEOPLE.key).where(
        f"tipo_pessoa = {RETAIL_SUPPLIER}"
    )
    cities = preferred_addresses(sources).selectExpr("person_id AS id_pessoa", "city")
    retail = lookup(people, cities, "id_pessoa").selectExpr(
        f"'{RETAIL}' AS origin",
        "id_pessoa AS supplier_id",
        "nome AS supplier_name",
        "city",
        f"'{HOME_COUNTRY}' AS country",
        EXTRACTED_ON,
    )
    export = _read_export_members(sources, "supplier", pick).selectExpr(
        f"'{EXPORT}' AS origin",
        "master_id AS supplier_id",
        "master_name AS supplier_name",
        "city",
        "country",
        EXTRACTED_ON,
    )
    return union_by_name([retail, export])


def sellers(sources: Sources, pick: ExtractSelector = first_extract) -> DataFrame:
    """Return export employees as sellers; the name is null if the first or last name is null."""
    return _read_export_members(sources, "employee", pick).selectExpr(
        "master_id AS seller_id",
        "concat(first_name, ' ', master_name) AS seller_name",
        "job_title",
        "city",
        "country",
        "hire_date",
        "reports_to AS boss_id",
        EXTRACTED_ON,
    )


def carriers(sources: Sources, pick: ExtractSelector = first_extract) -> DataFrame:
    """Return the export system's shippers as carriers."""
    return _read_export_members(sources, "shipper", pick).selectExpr(
        "master_id AS carrier_id", "master_name AS carrier_name", "phone", EXTRACTED_ON
    )


MEMBER_BUILDERS = {
    PRODUCT: products,
    CUSTOMER: customers,
    SUPPLIER: suppliers,
    SELLER: sellers,
    CARRIER: carriers,
}
