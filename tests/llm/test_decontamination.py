import random
import re

import pytest

from starloom.llm import frames, queries
from starloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_corpus_df,
    get_physical_plan,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_contamination_brute_force(texts, items, threshold=0.8):
    items = [
        (item_id, item_shingles)
        for item_id, text in items.items()
        if (item_shingles := shingles(text))
    ]
    return sorted(
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in zip(
            texts, map(shingles, texts.values()), strict=True
        )
        for item_id, item_shingles in items
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    )


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def test_benchmark_leaks_match_brute_force(spark, sample):
    texts = column(sample.folder, "documents", "doc_id", "text")
    expected = find_contamination_brute_force(
        texts, column(sample.folder, "benchmark", "item_id", "text")
    )
    leaks = queries.benchmark_leaks(spark, sample.folder)
    assert expected and collect_sorted_rows(leaks) == expected
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(leaks)
    )


@pytest.mark.parametrize("threshold, broadcast_rows", [(0.8, 1_000_000), (0.5, 0)])
def test_detects_partial_overlap_across_item_sizes(
    spark, monkeypatch, threshold, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    items = {
        size: generate_text(size + 4, size)
        for size in (1, 2, 5, 7, 8, 15, 40, 127, 128, 1000)
    }
    rng, texts = random.Random(0), {}
    for size, item in items.items():
        for overlap_ratio in (0.3, 0.5, 0.79, 0.8, 0.81, 1):
            words = item.split()[: int(size * overlap_ratio) + 4]
            reformatted = ", ".join(words).upper()
            texts[len(texts)] = (
                f"{generate_text(rng.randrange(400), rng.random())} {reformatted}"
            )
    actual = find_contamination(
        create_corpus_df(spark, texts),
        create_benchmark_df(spark, items.items()),
        threshold,
    )
    assert collect_sorted_rows(actual) == find_contamination_brute_force(
        texts, items, threshold
    )


def test_detects_short_items_inside_longer_documents(spark):
    items = {size: generate_text(size, size) for size in range(1, 6)}
    texts, expected = {}, []
    for size, item in items.items():
        for text in (
            item,
            f"{item} a b c d e",
            f"a b c, {item.upper()}! d e",
            f"a b c d e {item}",
        ):
            expected.append((len(texts), size, 1, 1, 1.0))
            texts[len(texts)] = text
    clean_texts = {
        -1: f"a b {items[1]}s c d",
        -2: " a ".join(items[4].split()),
        -3: items[2].split()[0],
    }
    documents = create_corpus_df(spark, texts | clean_texts)
    benchmark = create_benchmark_df(spark, items.items())
    assert collect_sorted_rows(find_contamination(documents, benchmark)) == expected
    assert {
        row.doc_id for row in drop_contaminated(documents, benchmark).collect()
    } == set(clean_texts)


def test_decontamination_handles_edge_cases(spark):
    item = generate_text(12, 1)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, f"{generate_text(200_000, 2)}\n{item}", "x marks a spot"]
        )
    )
    documents = create_corpus_df(spark, [*texts.items(), (6, texts[6]), (None, item)])
    items = [(1, item), (1, item), (None, item), (2, None), (3, "?"), (4, "X!")]
    benchmark = create_benchmark_df(spark, items)
    expected = [
        (3, 4, 1, 1, 1.0),
        (6, None, 8, 8, 1.0),
        (6, 1, 8, 8, 1.0),
        (7, 4, 1, 1, 1.0),
    ]
    assert collect_sorted_rows(find_contamination(documents, benchmark)) == expected
    decontaminated = drop_contaminated(documents, benchmark)
    assert collect_sorted_rows(decontaminated) == collect_sorted_rows(
        documents.where("doc_id NOT IN (3, 6, 7)")
    )


def test_decontamination_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_corpus_df(spark, {1: "a text"}), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            create_corpus_df(spark, {}), create_benchmark_df(spark, [(1, "an item")])
        ).count()
        == 0
    )
