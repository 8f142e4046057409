"""Tests for staging and the jobs that ingest downloaded files into tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.plans import external
from starloom.sources.schemas import RETAIL_LINES, RETAIL_SALES
from tests.support import collect_sorted_rows


def count_by_reason(quarantine_df):
    return Counter(row.reason for row in quarantine_df.collect())


def test_bulletin_extract_is_sorted_and_quarantines_invalid_records(
    spark, awkward, store, tmp_path
):
    external.extract_fx_bulletins(spark, awkward.folder, store.root)
    (csv_path,) = tmp_path.glob("store/extracts/fx_bulletins/*.csv")
    assert csv_path.read_bytes().splitlines() == [
        b"rate_date;buy_rate;sell_rate",
        b"2010-01-04;1.700001;2.000000",
        b"2010-01-05;0.000000;3.000000",
        b"2010-01-11;1.250000;2.000000",
    ]
    assert count_by_reason(store.read(external.FX_DOCUMENT_QUARANTINE)) == dict(
        unreadable_body=7, bad_date=8, bad_rate=4
    )


def test_municipality_extract_writes_matched_cities_and_quarantines_unmatched(
    spark, awkward, store
):
    cities = external.extract_municipalities(
        spark, awkward.folder, store.root
    ).collect()
    matched_cities = [city for city in cities if city.municipality_code]
    assert 0 < len(matched_cities) == store.read(external.MUNICIPALITY_EXTRACT).count()
    assert count_by_reason(
        store.read(external.MUNICIPALITY_DOCUMENT_QUARANTINE)
    ) == dict(unreadable_body=3, city_not_found=len(cities) - len(matched_cities))


def test_invalid_municipality_lines_are_quarantined_with_file_and_line_number(
    spark, awkward, store
):
    external.municipality_file_read(spark, awkward.folder, store.root)
    quarantine_df = store.read(external.MUNICIPALITY_LINE_QUARANTINE)
    assert collect_sorted_rows(
        quarantine_df.select("subject", "line_number", "reason")
    ) == [
        ("cities_1.csv", 7, "bad_population"),
        ("cities_1.csv", 8, "wrong_fields"),
        ("cities_1.csv", 9, "wrong_fields"),
        ("cities_1.csv", 10, "bad_city"),
        ("cities_1.csv", 12, "wrong_fields"),
        ("cities_1.csv", 13, "bad_population"),
        ("cities_2.csv", 3, "bad_population"),
    ]


def test_fx_file_merge_is_idempotent(spark, awkward, store):
    first_run = collect_sorted_rows(
        external.fx_file_merge(spark, awkward.folder, store.root)
    )
    second_run = collect_sorted_rows(
        external.fx_file_merge(spark, awkward.folder, store.root)
    )
    assert {row[3] for row in first_run} == {"inserted", "updated", "unchanged"}
    assert second_run == first_run
    assert collect_sorted_rows(store.read("ext.fx_bulletins")) == [
        row[:3] for row in first_run
    ]
    assert collect_sorted_rows(store.read("ext.fx_daily"))[-1][0] == first_run[-1][0]
    assert store.read(external.FX_LINE_QUARANTINE).count() == 9


def test_extracts_can_be_loaded_as_external_data(spark, sample, store):
    bulletins_df = external.extract_fx_bulletins(spark, sample.folder, store.root)
    cities_df = external.extract_municipalities(spark, sample.folder, store.root)
    extracts = (external.MUNICIPALITY_EXTRACT, external.BULLETIN_EXTRACT)
    paths = [store.paths(store.tables()[name])[0] for name in extracts]
    external.external_data_load(spark, sample.folder, store.root, *paths)

    assert collect_sorted_rows(store.read("ext.fx_bulletins")) == collect_sorted_rows(
        bulletins_df
    )
    columns = ["municipality_code", "population", "population_year"]
    matched_df = (
        cities_df.where("municipality_code IS NOT NULL").select(columns).distinct()
    )
    assert collect_sorted_rows(
        store.read("ext.municipalities").select(columns)
    ) == collect_sorted_rows(matched_df)


@pytest.mark.parametrize(
    "line, error",
    [
        ("2025-01-02;2;2", "twice"),
        ("2025-01-03;1,5;2", "invalid cotacao_compra 1,5"),
        ("2025-01-03;1.5", "FAILED_READ_FILE"),
    ],
)
def test_invalid_bulletin_file_aborts_load(spark, empty, store, tmp_path, line, error):
    csv_path = tmp_path / "rates.csv"
    csv_path.write_text(f"any;header;names\r\n2025-01-02;1.5;1.6\r\n{line}\r\n")
    with pytest.raises(Exception, match=error):
        external.external_data_load(
            spark, empty.folder, store.root, bulletin_files=str(csv_path)
        )
    assert store.tables() == {}
