"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the schema.
The cheapest filter runs first. PII redaction runs after deduplication and decontamination,
because both need the original text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.frames import limit_batch_size, materialize
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import find_personal_data, redact
from starloom.llm.quality import filter_by_quality
from starloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Documents with null or empty text are always dropped. Without labels, all others are kept.
    """
    return filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster.

    Documents with null or empty text are never treated as duplicates and are kept.
    """
    limit_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; those with null or empty text are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = redact(docs, find_personal_data(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document segment.

    Null or empty text is encoded as a single end-of-document token.
    """
    limit_batch_size(spark)
    return queries.with_checksums(pack_documents(docs, queries.default_tokenizer()))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Rows with a null ``doc_id`` are dropped. An empty input table produces an empty result.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.source_dir).write.parquet(arguments.output)
