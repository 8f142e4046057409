import os
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries, tokenization
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.text import TextBuffer
from tests.llm.support import EDGE_CASE_TEXTS, column, create_corpus_df, generate_text


def encode_with_reference_tokenizer(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or queries.default_tokenizer())
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def assert_packed(pieces, texts, sequence_length):
    """Assert that each token is packed once, with no gaps, and only the last sequence may be partial."""
    ids_by_doc = dict(
        zip(
            texts,
            encode_with_reference_tokenizer([text or "" for text in texts.values()]),
            strict=True,
        )
    )
    doc_offsets, global_offset = defaultdict(int), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = np.array([*ids_by_doc[piece.doc_id], 0], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        doc_offsets[piece.doc_id] += piece.length
        global_offset += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids_by_doc.items()
    }


def test_packs_entire_corpus_and_groups_similar_documents(spark, sample):
    pieces = queries.packed_pieces(spark, sample.folder).collect()
    assert_packed(pieces, column(sample.folder, "documents", "doc_id", "text"), 1024)
    languages = column(sample.folder, "documents", "doc_id", "lang")
    doc_starts = sorted(
        (row.sequence_id, row.offset, row.doc_id) for row in pieces if row.start == 0
    )

    def compute_same_language_rate(doc_ids):
        return np.mean([languages[a] == languages[b] for a, b in pairwise(doc_ids)])

    assert (
        compute_same_language_rate([row[2] for row in doc_starts])
        > compute_same_language_rate(sorted(languages)) + 0.3
    )


def test_packing_of_edge_cases_and_duplicates_is_independent_of_partitioning(
    spark, configure
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(200_000, 0),
                "<|endoftext|>",
                *["a copy"] * 500,
            ],
            -3,
        )
    )
    documents_df = create_corpus_df(
        spark, [*texts.items(), (9, "a copy"), (-3, None), (None, "no id")]
    )

    def pack():
        pieces_df = pack_documents(
            documents_df, queries.default_tokenizer(), sequence_length=5000
        )
        return sorted(queries.with_checksums(pieces_df).collect())

    pieces = pack()
    assert_packed(pieces, texts, 5000)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert pack() == pieces


def test_assembled_sequences_preserve_piece_order(spark):
    pieces_df = pack_documents(
        create_corpus_df(spark, {1: "one two", 2: "three"}), queries.default_tokenizer()
    )
    (sequence,) = assemble_sequences(pieces_df).collect()
    ids_by_doc = dict(
        zip((1, 2), encode_with_reference_tokenizer(["one two", "three"]), strict=True)
    )
    first, second = (ids_by_doc[doc_id] for doc_id in sequence.doc_ids)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*first, 0, *second, 0]
    assert sequence.offsets == [0, len(first) + 1]


def test_empty_table_has_no_pieces(spark):
    assert (
        pack_documents(create_corpus_df(spark, {}), queries.default_tokenizer()).count()
        == 0
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_with_cached_chunks_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_IDS", 200)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenization.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(st.lists(st.text("  \n\t\x1c\x85\xa0\N{EM SPACE}'stA1.,é文😀")))
    @example(["one\n\n", "two...", ".three"])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(TextBuffer.of(pa.array(texts, pa.string())))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_matches_reference()
