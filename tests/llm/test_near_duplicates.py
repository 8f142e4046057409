import random
from collections import defaultdict
from itertools import combinations

import pytest

from starloom.llm import near_duplicates, queries
from starloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    required_repetitions,
)
from tests.llm.support import EDGE_CASE_TEXTS, column, create_corpus_df, generate_text
from tests.support import collect_sorted_rows


def find_near_duplicates_brute_force(texts, threshold=0.8):
    shingles, adjacency = {}, defaultdict(set)
    for doc_id, text in texts.items():
        if words := (text or "").lower().encode().split():
            shingles[doc_id] = {
                b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }
    by_size = sorted(shingles.items(), key=lambda item: len(item[1]))
    for (a, smaller), (b, larger) in combinations(by_size, 2):
        overlap = (
            len(smaller & larger) if len(smaller) / len(larger) >= threshold else 0
        )
        if overlap / (len(smaller) + len(larger) - overlap) >= threshold:
            adjacency[a].add(b)
            adjacency[b].add(a)
    classes = {}
    for doc_id in sorted(texts):
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in classes:
                classes[node] = doc_id
                stack += adjacency[node]
    return [
        (doc_id, classes[doc_id], len(adjacency[doc_id]), classes[doc_id] != doc_id)
        for doc_id in sorted(texts)
    ]


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_duplicate_classes_match_brute_force(spark, sample):
    expected = find_near_duplicates_brute_force(
        column(sample.folder, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.duplicate_classes(spark, sample.folder)) == expected
    )


def test_handles_large_clusters_chains_and_pairs_at_threshold(spark):
    """The cluster spans many buckets and tiles, and only some of its pairs meet the threshold."""
    cluster = [
        mutate_text(generate_text(150, 0), 1 + seed % 3, seed) for seed in range(200)
    ]
    shared_passage = [
        f"{generate_text(60, 1)} {generate_text(30, seed)}"
        for seed in range(1000, 1200)
    ]
    source_words = generate_text(400, 2).split()
    chain = [" ".join(source_words[i : i + 100]) for i in range(0, 300, 10)]
    pairs = [
        generate_text(num_words, seed)
        for seed in range(2000, 2040)
        for num_words in (54, 44 - seed % 2)
    ]
    texts = cluster + cluster[:1] * 300 + shared_passage + chain + pairs
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))
    classes_df = near_duplicate_classes(
        create_corpus_df(spark, texts), max_bucket=16, max_block=32
    )
    assert collect_sorted_rows(classes_df) == find_near_duplicates_brute_force(texts)


def test_links_many_near_identical_variants_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_, **__):
        raise AssertionError("two variants were compared")

    monkeypatch.setattr(near_duplicates, "_count_links", fail_if_called)
    variants = {
        seed: mutate_text(generate_text(120, 0), 1, seed) for seed in range(3000)
    }
    classes_df = near_duplicate_classes(create_corpus_df(spark, variants))
    assert collect_sorted_rows(classes_df) == [
        (doc_id, 0, 2999, doc_id > 0) for doc_id in variants
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X ",
        long_text,
        mutate_text(long_text, 900, 0),
    ]
    texts = dict(enumerate(texts, -2))
    documents_df = create_corpus_df(
        spark, [*texts.items(), (1, "x"), (-2, None), (None, "x")]
    )
    expected = find_near_duplicates_brute_force(texts)
    assert collect_sorted_rows(near_duplicate_classes(documents_df)) == expected
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        row[:1] for row in expected if not row[3]
    ]


def test_empty_table_has_no_classes(spark):
    assert near_duplicate_classes(create_corpus_df(spark, {})).count() == 0


def test_higher_recall_requires_more_repetitions():
    assert (
        required_repetitions(0.8, 0.5)
        < required_repetitions(0.8, 0.9)
        < required_repetitions(0.8, 0.999)
    )
    with pytest.raises(ValueError, match="out of reach"):
        required_repetitions(0.8, 1.0)
