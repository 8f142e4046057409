"""Tests for PII detection and redaction. All addresses, card numbers and phone numbers are synthetic."""

import hashlib
import random
import re

from starloom.llm import queries
from starloom.llm.personal_data import find_personal_data, redact
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    create_corpus_df,
    get_physical_plan,
    table,
)
from tests.support import collect_sorted_rows


def is_luhn_valid(digits):
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_report_matches_reference_regexes(spark, sample):
    report_df = queries.personal_data_report(spark, sample.folder)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(report_df)
    )
    actual = collect_by_id(report_df)
    texts = column(sample.folder, "documents", "doc_id", "text")
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        seed_spans = find_reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in seed_spans)
        counts = [sum(span[0] == kind for span in seed_spans) for kind in PII_RULES]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert tuple(actual[doc_id]) == (doc_id, *counts, digest, serialized_spans, 0)


def test_finds_seed_spans_in_adversarial_texts(spark):
    fragments = [
        *"a1.@-+_ (\n😀",
        "a@b.c",
        "1.2",
        "0255",
        "256",
        "4111 1111",
        "-1111-1111",
        "+49 30",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(3000)),
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "4111 1111 1111 1111 7"]
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_reference_pii_spans(text)
    )
    assert {row[1] for row in expected} == set(PII_RULES)
    documents_df = create_corpus_df(
        spark, [*enumerate(texts), (len(texts) - 4, texts[-4]), (None, "a@b.c")]
    )
    seed_spans_df = find_personal_data(documents_df, iterations=0).select(
        "doc_id", "kind", "start", "end"
    )
    assert collect_sorted_rows(seed_spans_df) == expected


def test_bootstrapping_discovers_new_values_and_patterns(spark):
    seed_texts = [f"Please call me on +44 20 7946 00{n:02d} today." for n in range(60)]
    local_numbers = [f"020 7946 01{n:02d}" for n in range(12)]
    seed_pattern_texts = [
        f"Please call me on {number} today." for number in local_numbers
    ]
    new_pattern_texts = [
        f"Hotline: {number}" for number in [*local_numbers, "0800-555-199"]
    ]
    non_pii_texts = [
        f"Order A{n}X77Q shipped on 2024-05-{n % 28 + 1:02d}." for n in range(100)
    ]
    texts = dict(
        enumerate(seed_texts + seed_pattern_texts + new_pattern_texts + non_pii_texts)
    )

    def discover_values(iterations):
        spans = (
            find_personal_data(create_corpus_df(spark, texts), iterations)
            .where("NOT is_seed")
            .collect()
        )
        return {
            (span.kind, texts[span.doc_id][span.start : span.end]) for span in spans
        }

    assert discover_values(1) == {("phone", number) for number in local_numbers}
    assert discover_values(4) == {
        ("phone", number) for number in [*local_numbers, "0800-555-199"]
    }


def test_redaction_handles_overlapping_spans_long_texts_and_edge_case_rows(spark):
    repetitive_text = f"{'a' * 200_000} {'1 ' * 100_000}{'b.' * 100_000}"
    cases = {
        "﻿😀 ann@example.com, é +1 10.20.30.40 end": "﻿😀 [EMAIL], é [PHONE] end",
        "4111111111111111@example.com": "[EMAIL]",
        f"{repetitive_text} 10.0.0.1": f"{repetitive_text} [IP]",
        "é a@example.org " * 20_000: "é [EMAIL] " * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    documents_df = create_corpus_df(spark, enumerate(cases))
    redacted_df = redact(documents_df, find_personal_data(documents_df))
    assert redacted_df.columns == documents_df.columns
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        create_corpus_df(spark, enumerate(cases.values()))
    )


def test_redaction_offsets_are_correct_after_invalid_utf8(spark):
    """The texts are deliberately corrupted."""
    rows = [(1, b"\xf0 \xe2\x82 ann@example.com and more"), (2, b"\xf0 harmless")]
    documents_df = table(spark, rows, "doc_id long, text binary")
    documents_df = documents_df.selectExpr("doc_id", "string(text) AS text")
    redacted_df = redact(documents_df, find_personal_data(documents_df, iterations=0))
    expected = [(1, "\ufffd \ufffd [EMAIL] and more".encode()), rows[1]]
    assert (
        collect_sorted_rows(redacted_df.selectExpr("doc_id", "binary(text)"))
        == expected
    )


def test_empty_table_has_no_spans(spark):
    documents_df = create_corpus_df(spark, {})
    assert redact(documents_df, find_personal_data(documents_df)).count() == 0
