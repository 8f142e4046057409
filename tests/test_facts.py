"""Tests for fact table rules on individual rows with hand-calculated expected values."""

import json
from datetime import date, datetime
from decimal import Decimal

from starloom.warehouse import queries
from starloom.warehouse.derived import derive_star
from tests.support import collect_sorted_rows, write_sources

EXTRACT_DATE = date(2024, 9, 1)
FRIDAY = date(2025, 3, 7)
SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)


def build_order_row(order_id, day=SUNDAY, hour=8, **overrides):
    defaults = dict(customer_id=1, order_date=day, freight=32.38)
    return dict(
        order_id=order_id, loaded_at=datetime(2025, 3, 10, hour), **defaults | overrides
    )


def line(order_id, product_id=1, price=9.99, quantity=3, discount=0.15):
    amounts = dict(unit_price=price, quantity=quantity, discount=discount)
    return dict(order_id=order_id, product_id=product_id, **amounts)


def write_export_sources(source_dir, orders, lines):
    rates = {FRIDAY: Decimal("5.125"), MONDAY: Decimal("6")}
    return write_sources(
        source_dir,
        export_orders=orders,
        order_details=lines,
        export_masters=[
            dict(master_id=1, entity="customer", extracted_on=EXTRACT_DATE)
        ],
        produtos=[
            dict(id_produto=n, origem="EXPORT", extracted_on=EXTRACT_DATE)
            for n in (1, 2)
        ],
        cotacao_dolar=[
            dict(data_cotacao=day, cotacao_compra=rate, cotacao_venda=rate + 1)
            for day, rate in rates.items()
        ],
    )


def test_sunday_order_uses_friday_fx_rate_and_rounds_at_each_step(spark, tmp_path):
    sales_df = queries.fact_sales_export(
        spark, write_export_sources(tmp_path, [build_order_row(1)], [line(1)])
    )
    amounts_df = sales_df.select("rate", "unit_price", "gross", "discount", "net")
    expected = ("5.125", "51.20", "153.60", "23.04", "130.56")
    assert collect_sorted_rows(amounts_df) == [tuple(map(Decimal, expected))]


def test_freight_is_counted_once_using_latest_order_version(spark, tmp_path):
    orders = [
        build_order_row(1, MONDAY, hour=9, shipped_date=FRIDAY),
        build_order_row(1),
        build_order_row(2, customer_id=7),
    ]
    source_dir = write_export_sources(
        tmp_path, orders, [line(1, product_id=1), line(1, product_id=2)]
    )
    deliveries_df = queries.fact_deliveries(spark, source_dir)
    assert collect_sorted_rows(
        deliveries_df["order_id", "customer_id", "freight", "item_count", "lead_days"]
    ) == [
        (1, 1, Decimal("194.28"), 2, -3),
        (2, None, Decimal("165.95"), None, None),
    ]


def test_rejected_line_records_first_failed_check_and_source_values(spark, tmp_path):
    orders = [
        build_order_row(2, day=None, customer_id=7),
        build_order_row(3, day=date(2025, 3, 11), customer_id=7),
        build_order_row(4, customer_id=7),
        build_order_row(5),
        build_order_row(6),
    ]
    lines = [line(n, product_id=9, price=1e30) for n in range(1, 6)] + [
        line(6, discount=10.0)
    ]
    rejects_df = derive_star(
        spark, write_export_sources(tmp_path, orders, lines)
    ).rejects()
    rows = collect_sorted_rows(
        rejects_df.where("fact = 'export'").select(
            "record_id", "reason", "source_values"
        )
    )
    expected_reasons = [
        "no_header",
        "bad_date",
        "no_rate",
        "no_party",
        "no_product",
        "bad_amount",
    ]
    assert [row[1] for row in rows] == expected_reasons
    assert json.loads(rows[-1][2])["source_discount"] == 10
