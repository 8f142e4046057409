"""Schema and key definitions for all source tables."""

from __future__ import annotations

from dataclasses import dataclass

RETAIL = "RETAIL"
EXPORT = "EXPORT"


@dataclass(frozen=True)
class SourceTable:
    """Source table definition. ``key`` is the natural key; ``may_repeat`` allows duplicate keys."""

    name: str
    schema: str
    key: tuple[str, ...]
    may_repeat: bool


RETAIL_SALES = SourceTable(
    "vendas",
    "id_venda bigint, id_pessoa bigint, data_venda date, data_faturamento date, tipo_venda int, "
    "loaded_at timestamp_ntz",
    key=("id_venda",),
    may_repeat=False,
)
RETAIL_LINES = SourceTable(
    "itens_vendas",
    "id_itemvenda bigint, id_venda bigint, id_produto bigint, quantidade int, "
    "vlr_unitario decimal(12,3), loaded_at timestamp_ntz",
    key=("id_itemvenda",),
    may_repeat=True,
)
PURCHASE_LINES = SourceTable(
    "itens_compras",
    "id_itemcompra bigint, id_compra bigint, id_pessoa bigint, data_pedido date, "
    "data_entrada date, id_produto bigint, quantidade int, vlr_unitario decimal(12,3)",
    key=("id_itemcompra",),
    may_repeat=False,
)
PEOPLE = SourceTable(
    "pessoas",
    "id_pessoa bigint, extracted_on date, tipo_pessoa int, nome string, cpf_cnpj string, "
    "sexo string, renda decimal(12,2), estado_civil string, data_nascimento date",
    key=("id_pessoa",),
    may_repeat=True,
)
ADDRESSES = SourceTable(
    "enderecos",
    "id_endereco bigint, id_pessoa bigint, id_logradouro bigint, tipo_endereco int, "
    "complemento string, preferencial boolean",
    key=("id_endereco",),
    may_repeat=False,
)
STREETS = SourceTable(
    "logradouros",
    "id_logradouro bigint, logradouro string, cep int, id_bairro bigint, nome_bairro string, "
    "regiao_cidade string, id_cidade bigint, nome_cidade string, id_uf bigint, "
    "nome_estado string, sigla string",
    key=("id_logradouro",),
    may_repeat=False,
)
PRODUCTS = SourceTable(
    "produtos",
    "id_produto bigint, origem string, extracted_on date, nome string, categoria string, "
    "preco decimal(12,3), descontinuado int",
    key=("origem", "id_produto"),
    may_repeat=True,
)
EXPORT_ORDERS = SourceTable(
    "export_orders",
    "order_id bigint, loaded_at timestamp_ntz, customer_id bigint, employee_id bigint, "
    "order_date date, required_date date, shipped_date date, ship_via bigint, freight float, "
    "ship_address string, ship_city string, ship_region string, ship_country string",
    key=("order_id",),
    may_repeat=True,
)
EXPORT_LINES = SourceTable(
    "order_details",
    "order_id bigint, product_id bigint, unit_price float, quantity smallint, discount float",
    key=("order_id", "product_id"),
    may_repeat=False,
)
EXPORT_MASTERS = SourceTable(
    "export_masters",
    "master_id bigint, entity string, extracted_on date, master_name string, first_name string, "
    "job_title string, hire_date date, reports_to bigint, city string, region_code string, "
    "country string, phone string, notes string",
    key=("entity", "master_id"),
    may_repeat=True,
)
BULLETINS = SourceTable(
    "cotacao_dolar",
    "data_cotacao date, cotacao_compra decimal(12,6), cotacao_venda decimal(12,6)",
    key=("data_cotacao",),
    may_repeat=False,
)
DOWNLOADS = SourceTable(
    "external_files",
    "file_id bigint, kind string, subject string, body string",
    key=("file_id",),
    may_repeat=False,
)

# Tables from the two operational systems, excluding the public datasets.
OPERATIONAL_TABLES = (
    RETAIL_SALES,
    RETAIL_LINES,
    PURCHASE_LINES,
    PEOPLE,
    ADDRESSES,
    STREETS,
    PRODUCTS,
    EXPORT_ORDERS,
    EXPORT_LINES,
    EXPORT_MASTERS,
)
SOURCE_TABLES = (*OPERATIONAL_TABLES, BULLETINS, DOWNLOADS)
