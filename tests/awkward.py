"""Generate small source tables covering the edge cases that the loads must handle.

All names, tax ids and documents here are synthetic test data, including the corrupted ones.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

STATES = [
    ("SP", "São Paulo"),
    ("RJ", "Rio de Janeiro"),
    ("PA", "Pará"),
    ("", None),
    (None, "?"),
]
CITY_NAMES = [
    "São Paulo",
    "Sao Paulo",
    "Niterói",
    "Belém",
    'Vila "Nova"; Sul',
    "",
    None,
]
SHIP_CITIES = [
    *CITY_NAMES,
    *(
        "SAO PAULO",
        "São Paulo",
        "São Paulo ",
        "NITEROI",
        "Straße",
        "STRASSE",
        "Ærø",
        "Αθήνα",
    ),
]
COUNTRIES = [
    "Brazil",
    "Brazil",
    "Brasil",
    "brazil",
    "USA",
    "Germany",
    "Korea",
    "",
    None,
]
PERSON_NAMES = [
    "Ana",
    "Ana ",
    "ANA",
    "Bruno; Filho",
    'Zé "Z"',
    "two\nlines",
    "é" * 256,
    "",
    None,
]
INCOMES = ["-1", "0", "0.01", "3000", "3000.01", "7500", "7500.01", "15000", "15000.01"]
PRICES = [
    "0",
    "0.005",
    "-0.005",
    "1.125",
    "1.134",
    "9.99",
    "19.995",
    "250",
    "999999999.999",
]
FLOATS = [
    0.0,
    32.38,
    0.15,
    -7.125,
    1234.125,
    99999.95,
    123456.7,
    1e-4,
    2.9e9,
    3e11,
    1e30,
]
FLOATS += [float("nan"), float("inf"), float("-inf")]
OUT_OF_RANGE_DATES = [
    None,
    date(1970, 1, 1),
    date(1995, 12, 31),
    date(2027, 1, 1),
    date(9999, 12, 31),
]
START_DATE = date(2024, 9, 20)
LARGE_ID = 2**62 + 11


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one_of = self.random.choice

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.one_of(edge_cases) if self.random.random() < 0.07 else default

    def reference(self, max_id: int) -> object:
        """Generate a skewed foreign key: 1 about a third of the time, rarely null or orphaned."""
        valid_id = 1 if self.random.random() < 1 / 3 else self.random.randint(1, max_id)
        return self.mostly(valid_id, None, -5, LARGE_ID)

    def day(self) -> date:
        return START_DATE + timedelta(days=self.random.randrange(480))

    def later(self, day: date) -> object:
        return self.mostly(
            day + timedelta(days=self.random.randint(-2, 25)), None, *OUT_OF_RANGE_DATES
        )

    def arrival(self, day: date) -> datetime:
        delay_hours = self.one_of([0, 5, 23, 700, 2000])
        return datetime.combine(day, datetime.min.time()) + timedelta(hours=delay_hours)

    def price(self) -> object:
        base_price = Decimal(self.random.randint(500, 90_000)) / 1000
        return self.mostly(
            self.mostly(base_price, *map(Decimal, PRICES)), None, Decimal("2.005")
        )

    def quantity(self) -> object:
        return self.mostly(self.random.randint(-2, 9), None, 0, 2**31 - 1, -(2**31))

    def extract_days(self) -> list[date]:
        months = self.random.sample(range(18), self.random.randint(1, 5))
        return [
            date(2024 + (month + 8) // 12, (month + 8) % 12 + 1, 1) for month in months
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8) + rows[:1] * 5
        self.random.shuffle(rows)
        return rows

    def extracts(self, static_fields: dict, **generators) -> list[dict]:
        """Generate dated snapshots of one member, randomly resampling some attributes in each."""
        state = {name: generate() for name, generate in generators.items()}
        rows = []
        for day in sorted(self.extract_days()):
            state |= {
                name: generate()
                for name, generate in generators.items()
                if self.random.random() < 0.3
            }
            rows.append({**static_fields, **state, "extracted_on": day})
        return rows


def _generate_retail_tables(gen: _RowGenerator) -> dict[str, list[dict]]:
    streets = []
    for street_id in range(1, 41):
        state_code, state_name = gen.one_of(STATES[:3] + STATES)
        streets.append(
            dict(
                id_logradouro=street_id,
                cep=gen.one_of([None, 1000 + street_id, 9000 - street_id]),
                id_bairro=street_id % 17,
                nome_bairro=gen.one_of(["Centro", "", None]),
                regiao_cidade=gen.one_of(["Norte", None]),
                id_cidade=street_id % 5,
                nome_cidade=gen.one_of(CITY_NAMES),
                id_uf=street_id % 3,
                nome_estado=gen.mostly(state_name, None, "Outro"),
                sigla=state_code,
            )
        )
    people = [
        row
        for person_id in [*range(1, 41), LARGE_ID]
        for row in gen.extracts(
            dict(
                id_pessoa=person_id,
                sexo="F",
                estado_civil=None,
                data_nascimento=date(1980, 2, 29),
            ),
            tipo_pessoa=lambda default=(3, 1, 1, 2)[person_id % 4]: gen.mostly(
                default, None, 2, 3, 9
            ),
            nome=lambda: gen.one_of(PERSON_NAMES),
            cpf_cnpj=lambda: gen.one_of(["000.111.222-34", "7", "", "12 ", None]),
            renda=lambda: gen.one_of([None, *map(Decimal, INCOMES)]),
        )
    ]
    addresses = [
        dict(
            id_endereco=address_id,
            id_pessoa=gen.reference(42),
            id_logradouro=gen.reference(42),
            preferencial=gen.one_of([True, True, False, None]),
        )
        for address_id in range(1, 140)
    ]
    sale_dates = {sale_id: gen.day() for sale_id in range(1, 301)}
    sale_headers = [
        dict(
            id_venda=sale_id,
            id_pessoa=gen.reference(40),
            data_venda=gen.mostly(day, *OUT_OF_RANGE_DATES),
            data_faturamento=gen.later(day),
            loaded_at=gen.arrival(day),
        )
        for sale_id, day in sale_dates.items()
    ]
    sale_lines = []
    for line in range(1, 901):
        sale_id = gen.reference(300)
        sale_lines.append(
            dict(
                id_itemvenda=line,
                id_venda=sale_id,
                id_produto=gen.reference(14),
                quantidade=gen.quantity(),
                vlr_unitario=gen.price(),
                loaded_at=gen.arrival(sale_dates.get(sale_id, START_DATE)),
            )
        )
    purchase_lines = []
    for purchase_id in range(1, 121):
        day = gen.day()
        header = dict(
            id_compra=gen.mostly(purchase_id, None, 1),
            id_pessoa=gen.mostly(4 * gen.random.randint(1, 10), None, 1, 77),
            data_pedido=gen.mostly(
                day, day.replace(day=1), day.replace(day=1), *OUT_OF_RANGE_DATES
            ),
            data_entrada=gen.later(day),
        )
        for _ in range(gen.random.randint(1, 3)):
            amounts = dict(quantidade=gen.quantity(), vlr_unitario=gen.price())
            line = dict(id_itemcompra=len(purchase_lines), id_produto=gen.reference(16))
            purchase_lines.append({**header, **line, **amounts})
    return dict(
        logradouros=streets,
        pessoas=gen.with_copies(people),
        enderecos=addresses,
        vendas=sale_headers,
        itens_vendas=gen.with_copies(sale_lines),
        itens_compras=purchase_lines,
    )


def _generate_export_tables(gen: _RowGenerator) -> dict[str, list[dict]]:
    entity_counts = dict(customer=12, employee=14, supplier=4, shipper=6, state=4)
    master_records = [
        row
        for entity, count in entity_counts.items()
        for master_id in range(1, count + 1)
        for row in gen.extracts(
            dict(
                master_id=master_id,
                entity=entity,
                job_title="Rep",
                hire_date=date(2001, 1, 1),
            ),
            master_name=lambda: gen.one_of(PERSON_NAMES),
            first_name=lambda: gen.one_of(["Kim", " Lee", None]),
            reports_to=lambda: gen.mostly(gen.random.randint(1, 14), None, 99),
            city=lambda: gen.one_of(CITY_NAMES),
            region_code=lambda: gen.one_of(["PA", "WA", "", None]),
            country=lambda: gen.one_of(COUNTRIES),
            phone=lambda: gen.one_of(["000", None]),
        )
    ]
    orders = []
    for order_id in range(1, 201):
        day = gen.day()
        for version in range(gen.one_of([1, 1, 2, 3])):
            orders.append(
                dict(
                    order_id=order_id,
                    loaded_at=gen.arrival(day) + timedelta(microseconds=version),
                    customer_id=gen.reference(11),
                    employee_id=gen.reference(13),
                    order_date=gen.mostly(day, *OUT_OF_RANGE_DATES),
                    shipped_date=gen.mostly(gen.later(day), date(2026, 12, 31)),
                    ship_via=gen.reference(5),
                    freight=gen.mostly(
                        gen.random.randint(1, 90_000) / 100, None, None, *FLOATS
                    ),
                    ship_city=gen.one_of(SHIP_CITIES),
                    ship_region=gen.one_of(
                        ["SP", "SP", "RJ", "PA", "WA", "W" * 31, "", None]
                    ),
                    ship_country=gen.one_of(COUNTRIES),
                )
            )
    detail_keys = {
        (gen.reference(200) or 0, gen.reference(14) or 0) for _ in range(700)
    }
    order_details = [
        dict(
            order_id=order_id,
            product_id=product_id,
            unit_price=gen.mostly(gen.random.randint(1, 20_000) / 100, *FLOATS),
            quantity=gen.mostly(gen.random.randint(1, 60), 0, -3, 32_767),
            discount=gen.mostly(
                gen.one_of([0, 0.05, 0.15, 1 / 3]), 1.5, 9.99996, -0.1, *FLOATS
            ),
        )
        for order_id, product_id in sorted(detail_keys)
    ]
    return dict(
        export_masters=gen.with_copies(master_records),
        export_orders=gen.with_copies(orders),
        order_details=order_details,
    )


def _build_exchange_rate_record(
    quoted_at: object, buy_rate: object, sell_rate: object = 2
) -> dict:
    return {
        "cotacaoCompra": buy_rate,
        "cotacaoVenda": sell_rate,
        "dataHoraCotacao": quoted_at,
    }


def _build_municipality_record(
    code: object, name: object, state: object = "SP"
) -> dict:
    return {
        "id": code,
        "nome": name,
        "microrregiao": {"mesorregiao": {"UF": {"sigla": state}}},
    }


def _build_population_response(series: object) -> str:
    return json.dumps([{"resultados": [{"series": [{"serie": series}]}]}, 7])


def _build_download_rows() -> list[dict]:
    bulletins = [
        _build_exchange_rate_record("2010-01-04 13:00:00.0", 1.7),
        _build_exchange_rate_record("2010-01-04 09:00:00.0", 1.7000005),
        _build_exchange_rate_record("2010-01-04 15:00:00.0", None),
        _build_exchange_rate_record("2010-01-05", 2e-7, 3),
        _build_exchange_rate_record("2010-01-06 13:00:00.0", "1.9"),
        _build_exchange_rate_record("2010-01-07 13:00:00.0", 1_000_000),
        _build_exchange_rate_record("2010-01-08 13:00:00.0", True),
        _build_exchange_rate_record("2010-01-11 13:00:00.0", -1.25),
        _build_exchange_rate_record("2010-02-30 13:00:00.0", 1.8),
        _build_exchange_rate_record("2010-1-12 13:00:00.0", 1.8),
        _build_exchange_rate_record("2010-01-13T13:00:00", 1.8),
        _build_exchange_rate_record(20100114, 1.8),
        *(None, 5, [], {}),
    ]
    base_json = json.dumps(
        {"value": [_build_exchange_rate_record("2011-01-03 13:00:00.0", 1.5)]}
    )
    municipalities = [
        _build_municipality_record(35, "SÃO PAULO"),
        _build_municipality_record(4, "são paulo", None),
        _build_municipality_record(None, "Belém"),
        3,
    ]
    municipalities += [
        {"id": 9, "nome": "Niterói", "microrregiao": None},
        _build_municipality_record(2, "Sao Paulo "),
    ]
    files = [
        ("fx_json", "2010", json.dumps({"other": 1, "value": bulletins})),
        (
            "fx_json",
            None,
            json.dumps(
                {"value": [_build_exchange_rate_record("2010-01-11 08:00:00.0", 1.25)]}
            ),
        ),
        *(
            ("fx_json", "2011", body)
            for body in (None, "", "{}", base_json[:-1], f"{base_json} x")
        ),
        ("fx_json", "2011", f"[{base_json}]"),
        ("fx_json", "2011", base_json.replace('"', "'")),
        ("places_json", "SP", json.dumps([_build_municipality_record(1, "Belém")])),
        ("places_json", "SP", json.dumps(municipalities, indent=1)),
        ("places_json", "SP", json.dumps(_build_municipality_record(1, "São Paulo"))),
        (
            "places_json",
            "RJ",
            json.dumps(
                [_build_municipality_record(33, city, "RJ") for city in CITY_NAMES]
            ),
        ),
        ("places_json", "RJ", '[{"id": 1, "nome": "Nit'),
        ("places_json", "PA", json.dumps([_build_municipality_record(15, "Belém")])),
        ("places_json", "PA", "[]"),
        (
            "population_json",
            "4",
            _build_population_response({"2026": "11904961", "2021": "5"}),
        ),
        ("population_json", "4", "<html>busy</html>"),
        ("population_json", "9", _build_population_response({"2026": "..."})),
        ("population_json", "33", _build_population_response({"recent": 6700000})),
        (
            "fx_csv",
            "rates_1.csv",
            "2030-01-01;9;9\n2024-10-01;5.1;5.2\n\n2024-10-05;5,1;5,2\n2026-02-30;1;1\n"
            "2026-03-02;1;1\n2026-03-02;2.000001;3\n2026-03-03; 1;1\n2026-03-04;1;1;\n"
            '2026-03-05;"1";1\n2026-03-06;1.;1\n2026-03-09;1234567;1\n2026-03-10;1.1234567;1',
        ),
        (
            "fx_csv",
            "rates_2.csv",
            "day;buy;sell\r\n2024-10-01;5.3;5.4\r\n2026-03-11;;1\r\n",
        ),
        ("fx_csv", "rates_3.csv", None),
        (
            "municipality_csv",
            "cities_1.csv",
            "1;Header;SP;1;1\n35;São Paulo;SP;1;2020\n35;São Paulo;SP;11451999;2022\n"
            '100;São Paulo;SP;0;2022\n7;NITERÓI;RJ;;\n8;"Vila ""Nova""; Sul";RJ;"12";2022\n'
            '9;Belém;PA;...;2022\n10;Belém;PA;5\n11;Belém;PA;5;2022;\n12;"";PA;5;2022\n\n'
            '13;"Belém;PA;5;2022\n14; Belém;PA;1234567890;2022\n15;Belém;PA;1303403;\n'
            '16;Sa"o;SP;007;2022\n17;Niterói;RJ;481749;2022\n18;Sao Paulo;RJ;9;2022',
        ),
        (
            "municipality_csv",
            "cities_2.csv",
            "\r\n17;Niterói;SP;10;2024\r\n19;Belém;RJ;-4;\r\n",
        ),
        ("unknown", "notes.txt", "a\nb"),
    ]
    return [
        dict(file_id=file_id, kind=kind, subject=subject, body=body)
        for file_id, (kind, subject, body) in enumerate(files, start=1)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    gen = _RowGenerator(seed)
    products = [
        row
        for origin in ("RETAIL", "EXPORT")
        for product_id in range(1, 19)
        for row in gen.extracts(
            dict(id_produto=product_id, origem=origin),
            nome=lambda: gen.one_of(PERSON_NAMES),
            categoria=lambda: gen.mostly(gen.one_of(["Grãos", "Chá; café", ""]), None),
            preco=lambda: gen.one_of([None, *map(Decimal, PRICES)]),
            descontinuado=lambda: gen.one_of([None, 0, 0, 1, -1]),
        )
    ]
    day_offsets = [
        day for day in range(11, 470) if day % 7 not in (1, 2) and not 95 < day < 115
    ]
    bulletins = [
        dict(
            data_cotacao=START_DATE + timedelta(days=offset),
            cotacao_compra=Decimal(gen.random.randint(2_500_000, 4_000_000)) / 10**6,
            cotacao_venda=Decimal("4.5"),
        )
        for offset in day_offsets
    ]
    return dict(
        **_generate_retail_tables(gen),
        **_generate_export_tables(gen),
        produtos=gen.with_copies(products),
        cotacao_dolar=bulletins,
        external_files=_build_download_rows(),
    )
