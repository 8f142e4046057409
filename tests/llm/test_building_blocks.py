import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import components, files, frames, parcels
from starloom.llm.components import connected_components
from starloom.llm.elias_fano import EliasFano
from starloom.llm.hilbert import hilbert_keys
from starloom.llm.text import TextBuffer, rebatch_by_size
from starloom.llm.training import sample_training_data
from tests.llm.support import create_corpus_df, get_physical_plan, table

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(
        st.text("ab\x00é \n\v") | st.text("ab", min_size=60, max_size=70), min_size=1
    )
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(strings):
    buffer = TextBuffer.of(pa.array(strings)[1:])
    spans = buffer.words()
    expected = [string.encode().split() for string in strings[1:]]
    words = [
        buffer.data[span].tobytes() for span in map(slice, spans.starts, spans.ends)
    ]
    assert [
        words[start:end] for start, end in itertools.pairwise(spans.offsets)
    ] == expected
    hashes = buffer.hashes(spans).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_rebatch_preserves_rows_and_isolates_oversized_text():
    texts = ["a" * 100, "b" * 100, "c" * 5000, "", "d"]
    batches = rebatch_by_size([pa.record_batch({"text": texts})], size=1000)
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:2],
        texts[2:3],
        texts[3:],
    ]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


@hypothesis_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 1 << 40), min_size=1, max_size=300))
def test_elias_fano_supports_random_access_and_successor_queries(gaps):
    values = np.cumsum(gaps)
    sequence = EliasFano.of(values)
    assert (sequence[np.arange(len(values))] == values).all()
    targets = np.concatenate([values, values + 1, np.abs(values - 1), [0, 1 << 60]])
    indices, is_equal = sequence.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all()
    assert (is_equal == np.isin(targets, values)).all()


def test_elias_fano_file_is_compact_and_memory_mapped(tmp_path):
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 64, 100_000))
    with files.create(f"file://{tmp_path}/sequence") as file:
        EliasFano.of(values).write(file)
    assert (tmp_path / "sequence").stat().st_size * 8 / len(values) < 8.1
    allocated_before = pa.total_allocated_bytes()
    with files.open_file(f"{tmp_path}/sequence") as file:
        sequence = EliasFano.read(file)
    assert pa.total_allocated_bytes() <= allocated_before
    assert (sequence[np.arange(len(values))] == values).all()


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(1 << 63), (1 << 63) - 1))))
def test_send_receive_preserves_values_and_order_per_destination(rows):
    destinations, values = np.array(rows, np.int64).reshape(-1, 2).T
    batch = parcels.send(destinations, lambda indices: [values[indices]])
    received = zip(batch["to"].to_pylist(), parcels.receive([batch]), strict=True)
    actual = [
        (destination, value)
        for destination, (payload,) in received
        for value in payload
    ]
    assert actual == sorted(rows, key=lambda row: row[0])


@pytest.mark.parametrize("edges_per_task", [0, 20, 1000])
def test_connected_components_handles_chains_stars_and_loops(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    chain = list(itertools.pairwise(range(60)))
    star = [(500, leaf) for leaf in range(400, 700)]
    edges = chain + star + [(900, 901), (901, 900), (950, 950)]
    random.Random(0).shuffle(edges)
    grouped = connected_components(spark.createDataFrame(edges)).groupBy("component")
    members = [
        sorted(nodes) for _, nodes in grouped.agg({"node": "collect_list"}).collect()
    ]
    assert sorted(members) == [list(range(60)), list(range(400, 700)), [900, 901]]


def test_filter_by_ids_skips_broadcast_above_row_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, ids = spark.range(10), spark.range(3)
    assert "Broadcast" in get_physical_plan(frames.filter_by_ids(df, ids))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 2)
    matched = frames.filter_by_ids(df, ids)
    assert "Broadcast" not in get_physical_plan(matched)
    assert matched.count() == 3


def test_arrow_batch_size_is_limited_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    frames.limit_batch_size(session)
    df = session.range(0, 3000, 1, 1).selectExpr("repeat('x', 4000)")
    assert max(df.mapInArrow(get_batch_sizes, "size long").collect()).size < 4 << 20
    session.conf.set(frames.BATCH_SIZE_SETTING, "9m")
    frames.limit_batch_size(session)
    assert session.conf.get(frames.BATCH_SIZE_SETTING) == "9m"


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts = frames.select_texts(
        create_corpus_df(spark, {n: f"{n} " * 50 for n in range(1000)})
    )
    labels = table(
        spark, [(n, int(n < 40)) for n in range(1000)], "doc_id long, quality int"
    )
    labels = labels.selectExpr("doc_id", "quality AS label")
    sample = sample_training_data(texts, labels, 60, 20, balanced=True)
    assert len(sample) == 60 and {len(text) for text in sample["text"].to_pylist()} == {
        20
    }
    assert 20 <= sum(sample["label"].to_pylist()) <= 40
    texts = texts.repartition(7)
    labels = labels.coalesce(1)
    assert sample == sample_training_data(texts, labels, 60, 20, balanced=True)
