"""Analytics tests on a dataset small enough to calculate every expected value by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.analytics import queries
from starloom.plans import warehouse
from tests.support import collect_sorted_rows, write_sources

FIRST = date(2024, 9, 1)
SECOND = date(2025, 6, 1)
LOADED = datetime(2025, 6, 1)


def rows(columns, *values, **constants):
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    def april(day):
        return date(2025, 4, day)

    return write_sources(
        tmp_path_factory.mktemp("shop"),
        pessoas=rows(
            "id_pessoa tipo_pessoa nome renda",
            (1, 1, "Ana", Decimal(2000)),
            (2, 1, "Bia", None),
            (3, 3, "Moinho", None),
            extracted_on=FIRST,
        ),
        enderecos=rows(
            "id_endereco id_pessoa id_logradouro",
            (1, 1, 1),
            (2, 2, 2),
            preferencial=True,
        ),
        logradouros=rows(
            "id_logradouro id_bairro sigla nome_estado",
            (1, 1, "BA", "Bahia"),
            (2, 2, "AC", "Acre"),
        ),
        produtos=rows(
            "origem extracted_on preco",
            ("RETAIL", FIRST, Decimal(10)),
            ("RETAIL", SECOND, Decimal(11)),
            ("EXPORT", FIRST, Decimal(4)),
            id_produto=1,
            nome="Chá",
            categoria="Bebidas",
        ),
        vendas=rows(
            "id_venda id_pessoa data_venda",
            (1, 1, april(1)),
            (2, 2, april(2)),
            (3, 2, date(2027, 1, 4)),
            loaded_at=LOADED,
        ),
        itens_vendas=rows(
            "id_itemvenda id_venda quantidade vlr_unitario",
            (1, 1, 2, Decimal(10)),
            (2, 1, 1, Decimal(12)),
            (3, 2, 1, Decimal(14)),
            (4, 3, 1, Decimal(99)),
            id_produto=1,
            loaded_at=LOADED,
        ),
        itens_compras=rows(
            "id_itemcompra id_compra data_entrada quantidade vlr_unitario",
            (1, 1, april(3), 10, Decimal(5)),
            (2, 2, april(9), 30, Decimal(7)),
            (3, 3, None, 5, Decimal(6)),
            id_pessoa=3,
            id_produto=1,
            data_pedido=april(1),
        ),
        export_masters=rows("master_id entity", (1, "customer"), extracted_on=FIRST),
        # Good Friday 2025 is 18 April, and 21 April is also a holiday.
        export_orders=rows(
            "order_id order_date shipped_date",
            (1, april(17), april(22)),
            (2, april(1), april(3)),
            (3, april(7), april(11)),
            customer_id=1,
            ship_country="Brazil",
            ship_region="BA",
            ship_city="Salvador",
            loaded_at=LOADED,
        ),
        order_details=rows(
            "order_id product_id unit_price quantity discount", (1, 1, 4.0, 2, 0.0)
        ),
        cotacao_dolar=rows(
            "data_cotacao cotacao_compra cotacao_venda",
            (april(1), Decimal(5), Decimal(6)),
            (april(30), Decimal(7), Decimal(8)),
        ),
    )


def test_product_margin_uses_quantity_weighted_averages(spark, shop):
    # 45 units were purchased for a total of 290, and 4 were sold for a total of 46.
    expected_metrics = map(Decimal, ["6.44", "11.50", "5.06", "44.0"])
    assert collect_sorted_rows(queries.product_margin(spark, shop)) == [
        (1, "Chá", 45, 4, *expected_metrics)
    ]


def test_pending_purchase_has_no_lead_time(spark, shop):
    # The two received purchases have lead times of 2 and 8 days.
    assert collect_sorted_rows(queries.supplier_lead_time(spark, shop)) == [
        (3, 3, 1, 5.0, 5.0, 8, 1)
    ]


def test_holidays_between_order_and_shipment_are_counted(spark, shop):
    assert collect_sorted_rows(queries.holiday_lead_time(spark, shop)) == [
        (0, 0, 2, 3.0, 4),
        (2, 0, 1, 5.0, 5),
    ]


def test_revenue_by_state_sums_both_sources_and_counts_their_orders_separately(
    spark, shop
):
    assert collect_sorted_rows(queries.revenue_by_state(spark, shop)) == [
        (1, "BA", "Bahia", 2 * 10 + 12 + 2 * 4 * 5, 2),
        (2, "AC", "Acre", 14, 1),
    ]


def test_sale_outside_calendar_is_reported_and_loads_after_calendar_is_extended(
    spark, shop, store
):
    warehouse.calendar_load(spark, shop, store.root)
    assert collect_sorted_rows(store.read(warehouse.UNCOVERED_DATES)) == [
        ("vendas", date(2027, 1, 4), 1)
    ]
    calendar_df = warehouse.calendar_load(
        spark, shop, store.root, last_day=date(2027, 12, 31)
    )
    assert collect_sorted_rows(
        calendar_df.where("year = 2027 AND in_use").select("date_key")
    ) == [(20270104,)]
    assert store.read(warehouse.UNCOVERED_DATES).isEmpty()
    load_summary = collect_sorted_rows(warehouse.facts_load(spark, shop, store.root))
    assert ("fato_vendas", "RETAIL", 4, 20 + 12 + 14 + 99) in load_summary
