"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Containment is the fraction of an item's word shingles that also occur in a document. Jaccard
similarity is not a substitute, since it approaches zero when the document is much longer than the
item. An item's sketch therefore holds its smallest shingle hashes, and a document's sketch holds
all of its hashes that are small enough to be in some item's sketch. The fraction of an item's
min-hashes found in a document estimates containment regardless of document length.

Items are partitioned by size, in powers of two (after Zhu, Nargesian, Pu and Miller, 2016). Each
partition has its own sketch size, minimum number of matching min-hashes for a candidate, and
minimum document length. Candidates are then verified against their full shingle sets.

Only built-in Spark functions are used. For a typically sized benchmark the sketches are
broadcast, so the corpus is scanned but only candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import (
    broadcast_if_small,
    let,
    filter_by_ids,
    materialize,
    select_texts,
)
from starloom.operators.frames import create_literal_df

MAX_SKETCH_SIZE = 32
# Require multiple matches so that a single common phrase does not produce a candidate.
MIN_GUARANTEED_MATCHES = 3
MAX_MISS_PROBABILITY = 1e-7


class SizePartition(NamedTuple):
    """Search parameters for items with ``2**size_class`` to ``2**(size_class + 1) - 1`` shingles."""

    size_class: int
    sketch_size: int
    matches_needed: int
    shortest_document: int

    @classmethod
    def tuned(cls, size_class: int, threshold: float) -> SizePartition:
        """Tune for no false negatives if possible, else for a rate of ``MAX_MISS_PROBABILITY``."""
        min_shared = max(1, math.floor(threshold * 2**size_class))
        max_missing = math.ceil((1 - threshold) * (2 ** (size_class + 1) - 1))
        if max_missing + MIN_GUARANTEED_MATCHES <= MAX_SKETCH_SIZE:
            min_matches = min(MIN_GUARANTEED_MATCHES, min_shared)
            return cls(size_class, max_missing + min_matches, min_matches, min_shared)
        size = MAX_SKETCH_SIZE
        binomial_cdf = accumulate(
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        min_matches = max(
            1, sum(probability <= MAX_MISS_PROBABILITY for probability in binomial_cdf)
        )
        return cls(size_class, size, min(min_matches, min_shared), min_shared)


def _split_words(text: Column | str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingle_hashes(text: Column | str, *widths: int) -> Column:
    """Hash the word shingles of each width; a text shorter than the width yields one shingle.

    Null words do not affect the hash, so a short text matches the same words in a longer text.
    """

    def hash_shingles(words: Column, width: int) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + offset) for offset in range(width))
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle_at))

    return let(
        _split_words(text),
        lambda words: F.concat(*(hash_shingles(words, width) for width in widths)),
    )


def _find_candidate_pairs(
    texts_df: DataFrame, items_df: DataFrame, threshold: float, widths: Sequence[int]
) -> DataFrame:
    """Return the (doc_id, item_key) pairs that share enough min-hashes for the item's partition."""
    partitions_df = create_literal_df(
        texts_df.sparkSession,
        [SizePartition.tuned(size_class, threshold) for size_class in range(31)],
        ", ".join(f"{name} int" for name in SizePartition._fields),
    )
    sketches_df = (
        items_df.withColumn("size_class", F.length(F.bin(F.size("shingles"))) - 1)
        .join(F.broadcast(partitions_df), "size_class")
        .select(
            "item_key",
            "matches_needed",
            "shortest_document",
            F.explode(F.slice("shingles", 1, "sketch_size")).alias("min_hash"),
        )
    )
    num_sketch_rows, max_sketch_hash = sketches_df.agg(
        F.count("*"), F.max("min_hash")
    ).first()
    # Use explode_outer: with explode, Spark computes the shingles twice to filter out empty arrays.
    doc_hashes_df = (
        texts_df.select("doc_id", shingle_hashes("text", *widths).alias("shingles"))
        .withColumn("length", F.size("shingles"))
        .select("doc_id", "length", F.explode_outer("shingles").alias("min_hash"))
        .where(F.col("min_hash") <= max_sketch_hash)
    )
    return (
        doc_hashes_df.join(broadcast_if_small(sketches_df, num_sketch_rows), "min_hash")
        .where("length >= shortest_document")
        .groupBy("doc_id", "item_key", "matches_needed")
        .agg(F.count_distinct("min_hash").alias("matches"))
        .where("matches >= matches_needed")
        .select("doc_id", "item_key")
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
) -> DataFrame:
    """Match documents (doc_id, text) to the benchmark items (item_id, text) they contain.

    Returns doc_id, item_id, shared_shingles, item_shingles and their exact ratio ``containment``,
    which is at least ``threshold``. Words are runs of letters and digits; case, punctuation and
    line breaks are ignored. An item with fewer than ``width`` words matches every document that
    contains them consecutively. Texts that are null or have no words never match, and duplicate
    rows count once. Items with a null id are still included in the search.
    """
    texts_df = select_texts(documents_df)
    shingles = F.sort_array(F.array_distinct(shingle_hashes("text", width)))
    item_width = F.least(F.size(_split_words("text")), F.lit(width)).alias("width")
    items_df = materialize(
        benchmark_df.select("item_id", shingles.alias("shingles"), item_width)
    )
    items_df = items_df.where("shingles IS NOT NULL").withColumn(
        "item_key", F.xxhash64("shingles")
    )
    distinct_items_df = items_df.select("item_key", "shingles").distinct()
    widths = sorted(
        row.width for row in items_df.select("width").distinct().collect()
    ) or [width]

    candidates_df = materialize(
        _find_candidate_pairs(texts_df, distinct_items_df, threshold, widths)
    )
    item_shingles_df = candidates_df.join(distinct_items_df, "item_key").select(
        "doc_id",
        "item_key",
        F.size("shingles").cast("long").alias("item_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    doc_shingles_df = filter_by_ids(texts_df, candidates_df.select("doc_id")).select(
        "doc_id",
        F.explode(F.array_distinct(shingle_hashes("text", *widths))).alias("shingle"),
    )
    return (
        item_shingles_df.join(doc_shingles_df, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_key", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= threshold)
        .join(items_df.select("item_key", "item_id").distinct(), "item_key")
        .select("doc_id", "item_id", "shared_shingles", "item_shingles", "containment")
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options: float
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` or with a null id, keeping all columns."""
    contaminated_ids_df = materialize(
        find_contamination(documents_df, benchmark_df, **options).select("doc_id")
    )
    return filter_by_ids(
        documents_df.where(F.col("doc_id").isNotNull()),
        contaminated_ids_df,
        "left_anti",
    )
