"""Queries that run each corpus operator on a full source table with production settings.

Queries report checksums in place of large operator outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    decontamination,
    extraction,
    language,
    near_duplicates,
    neighbours,
    ngram_model,
    packing,
    personal_data,
    quality,
    warc,
)
from starloom.llm.frames import limit_batch_size, materialize
from starloom.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Every job starts here, so also limit the session's batch size."""
    limit_batch_size(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, one of ``num_folds`` deterministic corpus splits."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Train the line-level quality model on 75% of the labelled documents."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold(2, 4))
    return quality.fit_quality_model(read_table(spark, sf_dir, "documents"), labels)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 5)
    model = ngram_model.train_ngram_model(documents.where(~held_out))
    scores = ngram_model.score_documents(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_main_text(read_table(spark, sf_dir, "pages"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on two thirds of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    model = language.fit_language_model(documents.where(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token IDs to each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ("sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns, "ids"
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = packing.pack_documents(documents, tokenizer_file or default_tokenizer())
    return with_checksums(pieces).drop("ids")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains at least 80% of the item."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and ``predicted`` label (1 good, 0 bad)."""
    score = quality.quality_score("text", quality_model(spark, sf_dir))
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", in_fold(2, 4).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, sf_dir, "documents")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, then read back and report each page."""
    archives = warc.write_archives(
        read_table(spark, sf_dir, "pages"), new_work_dir(spark)
    )
    captures = warc.reassemble_segments(warc.read_records(archives)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "problem",
        "record_id",
        "original_id",
    )
    resolved = warc.resolve_revisits(
        materialize(captures.distinct()), "payload_bytes", "payload_digest"
    )
    return resolved.select(*captures.columns[:4], "refers_to", "problem")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document seed counts by PII type, a seed digest and spans as ``kind:start:end``."""
    documents = read_table(spark, sf_dir, "documents")
    span_struct = F.struct(
        F.array_position(F.lit(list(personal_data.PII_TYPES)), F.col("kind")).alias(
            "order"
        ),
        "start",
        "kind",
        "is_seed",
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )
    detections = personal_data.find_personal_data(documents)
    detections = detections.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span_struct)).alias("found")
    )
    spans = F.coalesce("found", F.array())
    seeds = F.filter(spans, lambda span: span["is_seed"])

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda seed: seed["kind"] == kind)).cast("long")

    return (
        documents.select("doc_id")
        .join(detections, "doc_id", "left")
        .select(
            "doc_id",
            *(count_seeds(kind).alias(f"n_{kind}") for kind in personal_data.PII_TYPES),
            F.sha2(F.array_join(seeds["label"], ","), 256).alias("base_sha256"),
            F.array_join(spans["label"], ",").alias("spans"),
            (F.size(spans) - F.size(seeds)).cast("long").alias("n_discovered"),
        )
    )
