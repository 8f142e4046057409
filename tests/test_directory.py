import pytest

from starloom.functions import bitmaps
from starloom.operators.directory import LookupTable
from starloom.operators.frames import create_literal_df
from tests.support import collect_sorted_rows

IDS = [-(2**63), -65, -64, -1, 0, 1, 5, 62, 63, 64, 10**12, 2**63 - 1]
ENTRIES = [
    (key, index if index % 3 else None)
    for index, key in enumerate([*reversed(IDS), None])
]


@pytest.mark.parametrize(
    ("entries", "room", "is_packed"),
    [
        (ENTRIES, 9999, True),
        ([], 9999, True),
        (ENTRIES, 99, False),
        (ENTRIES * 2, 9999, False),
    ],
    ids=["fits", "empty", "too large", "repeated ids"],
)
def test_lookup_table_matches_left_join(spark, monkeypatch, entries, room, is_packed):
    monkeypatch.setattr(bitmaps, "MAX_BROADCAST_BYTES", room)
    lookup_df = create_literal_df(spark, entries, "id bigint, value bigint")
    df = create_literal_df(
        spark, [(key,) for key in [*IDS, 5, None, -2, 2, 65, 999]], "id bigint"
    )
    lookup_table = LookupTable(lookup_df, "known").packed()
    assert lookup_table.is_packed == is_packed
    expected_df = df.join(lookup_df.selectExpr("*", "true AS known"), "id", "left")
    assert collect_sorted_rows(lookup_table.attach(df)) == collect_sorted_rows(
        expected_df
    )
