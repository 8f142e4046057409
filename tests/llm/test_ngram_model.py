import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.ngram_codes import WordCodes
from starloom.llm.ngram_model import NgramModel, score_documents, train_ngram_model
from starloom.llm.ngram_trie import COST_UNITS_PER_LOG10, Trie, quantise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    create_corpus_df,
    generate_text,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceNgramModel:
    """Dictionary-based reference implementation of NgramModel."""

    def __init__(self, texts, discount=0.9):
        self.discount = discount
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.total = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.successors = defaultdict(Counter)
        for text in texts:
            for second_previous, previous, word in self.trigrams(text):
                self.successors[previous,][word] += 1
                self.successors[second_previous, previous][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.successors.items()
        }

    def trigrams(self, text):
        words = ["start", "start", *tokens(text)]
        return zip(words, words[1:], words[2:], strict=False)

    def backoff(self, context):
        return self.discount * len(self.successors[context]) / self.totals[context]

    def probability(self, context, word):
        if not context:
            return (self.counts[word] + 0.5) / self.total
        lower_order_prob = self.probability(context[1:], word)
        if context not in self.totals:
            return lower_order_prob
        discounted_prob = (
            max(self.successors[context][word] - self.discount, 0)
            / self.totals[context]
        )
        return discounted_prob + self.backoff(context) * lower_order_prob

    def quantised(self, context, word):
        def quantise_log10(probability):
            return (
                round(math.log10(probability) * COST_UNITS_PER_LOG10)
                / COST_UNITS_PER_LOG10
            )

        if context and context not in self.totals:
            return self.quantised(context[1:], word)
        if context and word not in self.successors[context]:
            return quantise_log10(self.backoff(context)) + self.quantised(
                context[1:], word
            )
        return quantise_log10(self.probability(context, word))

    def row(self, text):
        words = tokens(text)
        return {
            "n_tokens": len(words),
            "n_known": sum(word in self.counts for word in words),
            "train_tokens": self.counts.total(),
            "base_score": sum(
                math.log10((self.counts[word] + 0.5) / self.total) for word in words
            ),
            "score": sum(
                self.quantised(ngram[:2], ngram[2]) for ngram in self.trigrams(text)
            ),
        }


def assert_scores(scores, texts, reference_model):
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = reference_model.row(text)
        assert {name: scores[doc_id][name] for name in expected} == pytest.approx(
            expected, 1e-9
        )


def test_corpus_scores_match_reference_model(spark, sample):
    texts = column(sample.folder, "documents", "doc_id", "text")
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    scores = collect_by_id(queries.language_model_scores(spark, sample.folder))
    assert {doc_id for doc_id, row in scores.items() if row.held_out} == held_out
    assert_scores(
        scores,
        texts,
        ReferenceNgramModel([texts[doc_id] for doc_id in texts.keys() - held_out]),
    )
    assert (
        sum(scores[doc_id].score - scores[doc_id].base_score for doc_id in held_out) > 0
    )


def test_probabilities_sum_to_one_for_any_context():
    reference_model = ReferenceNgramModel(
        [generate_text(80, seed, 12) for seed in range(5)]
    )
    words = [*reference_model.counts, "unseen"]
    for context in [
        ("start", "start"),
        (b"w1", b"w2"),
        ("unseen", "unseen"),
        (b"new", b"w3"),
    ]:
        assert sum(
            reference_model.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_sharded_model_handles_rare_words_bigram_skew_and_edge_case_rows(
    spark, tmp_path, many_partitions
):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(200, seed, 300) + " Of THE" * 50 for seed in range(20)),
    ]
    rows = [*enumerate(training_texts), (3, training_texts[3])]
    train_ngram_model(
        create_corpus_df(spark, rows),
        str(tmp_path),
        max_vocabulary=100,
        tokens_per_shard=500,
    )
    model = NgramModel.load(spark, str(tmp_path))
    assert model.shards.size() > 10 and model.shards.rare_words > 150

    texts = dict(
        enumerate(
            [*training_texts[:9], "of the of the", generate_text(300_000, 99, 400)], -4
        )
    )
    documents_df = create_corpus_df(
        spark, [*texts.items(), (3, texts[3]), (None, "no id")]
    )
    reference_model = ReferenceNgramModel([text for _, text in rows])
    assert_scores(
        collect_by_id(score_documents(documents_df, model)), texts, reference_model
    )


@pytest.mark.parametrize("max_vocabulary", [0, 3])
def test_out_of_vocabulary_words_keep_distinct_ngrams(spark, max_vocabulary):
    training_texts = ["a b c", "d e f", "a b c a b f"] * 9
    model = train_ngram_model(
        create_corpus_df(spark, enumerate(training_texts)),
        max_vocabulary=max_vocabulary,
        tokens_per_shard=8,
    )
    texts = dict(
        enumerate(
            ["d e f", "f e d", "a b c", "a e c", f"d {generate_text(200, 1)} e f"]
        )
    )
    scores = collect_by_id(score_documents(create_corpus_df(spark, texts), model))
    assert_scores(scores, texts, ReferenceNgramModel(training_texts))
    assert scores[0].score > scores[1].score


def test_shard_encodes_millions_of_words_without_collisions():
    codes, num_words = WordCodes(3), 2_200_000
    hashes = -1 - np.arange(num_words)
    trigrams, counts = codes.add_up(
        np.stack([hashes, np.roll(hashes, 1), np.roll(hashes, -1)])
    )
    assert len(counts) == num_words
    ids = codes.numbered(trigrams, np.sort(hashes))
    unigrams = np.full(num_words + 3, 1 / num_words)
    trie = Trie.of(unigrams, (ids[::2], counts), (ids, counts), 0.5)
    assert (
        trie.costs(ids[:, ::997], quantise(unigrams))
        == quantise(0.75 + 0.25 / num_words)
    ).all()


def test_handles_empty_tables(spark):
    empty_df = create_corpus_df(spark, {})
    model = train_ngram_model(empty_df)
    assert score_documents(empty_df, model).count() == 0
    (row,) = score_documents(
        create_corpus_df(spark, {7: "some words"}), model
    ).collect()
    assert tuple(row) == pytest.approx((7, 3, 0, 0, 0, 0))
