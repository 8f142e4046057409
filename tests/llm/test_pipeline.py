from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import queries
from tests.llm.support import column, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def source_folder(spark, sample, tmp_path):
    def write_source_tables(documents_df):
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        for name in ("labels", "benchmark"):
            df = queries.read_table(spark, sample.folder, name)
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_source_tables


def decode_packed_documents(pieces_df):
    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    for piece in sorted(pieces_df.collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, sample, documents, source_folder
):
    texts = column(sample.folder, "documents", "doc_id", "text")
    labels = column(sample.folder, "labels", "doc_id", "quality")
    lines = (
        line
        for doc_id, label in labels.items()
        if label
        for line in texts[doc_id].split("\n")
    )
    benchmark_items = column(sample.folder, "benchmark", "item_id", "text").values()
    lines = [
        line for line in lines if len(line) > 200 and not any(map(str.isdigit, line))
    ]
    lines = [
        line for line in lines if not any(item[:30] in line for item in benchmark_items)
    ]
    clean_text, contamination_base, pii_base = (
        "\n".join(lines[start::37][:6]) for start in (0, 12, 24)
    )
    # The spam text and email address are synthetic.
    injected_texts = {
        5000: clean_text,
        5001: clean_text,
        5002: f"{clean_text} And so on.",
        5003: f"{contamination_base}\n{next(iter(benchmark_items))}",
        5004: f"{pii_base} Write to ann@example.com soon.",
        5005: "BUY!! NOW!! " * 50,
        5006: None,
        5007: "",
        None: contamination_base,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items(), (5000, clean_text)]
    ]
    injected_df = table(spark, rows, DOCUMENT_SCHEMA)
    folder = source_folder(documents.unionByName(injected_df, allowMissingColumns=True))

    packed_texts = decode_packed_documents(corpus_pipeline.run(spark, folder))
    retained_injected_texts = {
        doc_id: text for doc_id, text in packed_texts.items() if doc_id not in texts
    }
    assert retained_injected_texts == {
        5000: clean_text,
        5004: f"{pii_base} Write to [EMAIL] soon.",
    }
    assert len(set(packed_texts.values())) == len(packed_texts) > 0.7 * len(texts)


def test_stages_preserve_schema_of_empty_table(spark, source_folder):
    folder = source_folder(table(spark, [], DOCUMENT_SCHEMA))
    empty_df = queries.read_table(spark, folder, "documents")
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [empty_df.dtypes] * 4
    assert not any(result.count() for result in results)
