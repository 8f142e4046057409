"""Jaccard self-join on word shingles using CPSJoin (Christiani, Pagh and Sivertsen, 2018).

1. Deduplicate documents with identical shingles into one set, so copies add no further work.
2. Recursively split the sets into buckets. Each bucket samples MinHash signature positions and
   groups its sets by their value at each one. A pair at the threshold shares one child bucket on
   average, while less similar pairs separate quickly. Enough repetitions run in parallel to reach
   the target recall.
3. Compare signatures by brute force once a bucket is small enough. If a bucket is still oversized
   at the maximum depth, its sets match on ten sampled shingles and all become candidates.
4. Verify each candidate cluster with exact Jaccard similarity, in tiles of bounded size.

No step emits all matching pairs. A bucket or tile returns one row per set, with its link count and
a spanning forest edge. In a large cluster, the triangle inequality guarantees that the sets near
the centroid (the core) are all linked, so they are never compared with each other and large numbers
of near-identical variants take linear time. Only a cluster's outer sets are compared with all the
others, using evenly distributed matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from starloom.llm.components import connected_components, local_components
from starloom.llm.frames import iter_groups, filter_by_ids, materialize, select_texts
from starloom.llm.text import TextBuffer, rebatch_by_size
from starloom.operators.joins import lookup

SIGNATURE_SIZE = 128
# Number of splits in each round; bucket sizes are recomputed after every round.
SPLITS_PER_ROUND = (1, 3, 6)
MAX_BLOCK_SHINGLES = 500_000
CENTROID_SAMPLE_SIZE = 7
SHINGLES_PER_PRODUCT = 4096

_MINHASH_MULTIPLIERS = mix64(np.arange(1, SIGNATURE_SIZE + 1)).astype(np.uint32) | 1


def shingles(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased ``width``-word shingles and their per-text offsets.

    A text with fewer than ``width`` words has one shingle; a text with no words has none.
    """
    texts = TextBuffer.of(pc.utf8_lower(strings))
    words = texts.words()
    word_hashes = texts.hashes(words)
    word_counts = np.diff(words.offsets)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], sizes)
    ends = words.offsets[1:].repeat(sizes)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        indices = starts + step
        hashes = mix64(
            hashes + word_hashes.take(indices, mode="clip") * (indices < ends)
        )
    return hashes, sizes_to_offsets(sizes)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        hashes, offsets = shingles(batch["text"], width)
        has_words = np.diff(offsets) > 0
        offsets, hashes32 = np.unique(offsets), hashes.astype(np.uint32)
        digest = [
            row_sums(values, offsets, np.uint64) for values in (hashes, mix64(hashes))
        ]
        minhashes = [
            np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
            for multiplier in _MINHASH_MULTIPLIERS
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].filter(has_words),
                "n_shingles": np.diff(offsets),
                "digest": pa.array(map(bytes, np.column_stack(digest)), pa.binary()),
                "signature": pa.array(
                    map(bytes, np.column_stack(minhashes)), pa.binary()
                ),
            }
        )


def _min_signature_matches(threshold: float) -> int:
    """Return the match count cutoff: four standard deviations below the mean at ``threshold``."""
    mean = threshold * SIGNATURE_SIZE
    return max(1, math.floor(mean - 4 * math.sqrt(mean * (1 - threshold))))


def required_repetitions(threshold: float, recall: float) -> int:
    """Return the repetitions needed to reach ``recall`` at ``threshold``, even at maximum depth."""
    match_counts = range(SIGNATURE_SIZE + 1)
    match_probs = np.array(
        [
            math.comb(SIGNATURE_SIZE, n)
            * threshold**n
            * (1 - threshold) ** (SIGNATURE_SIZE - n)
            for n in match_counts
        ]
    )
    match_probs[: _min_signature_matches(threshold)] = 0
    if recall >= match_probs.sum():
        raise ValueError(
            f"a recall of {recall} is out of reach at the threshold {threshold}"
        )
    num_children, extra_child_prob = divmod(1 / threshold, 1)
    collision_probs = np.ones(len(match_counts))
    for _ in range(sum(SPLITS_PER_ROUND)):
        miss_probs = 1 - collision_probs * np.array(match_counts) / SIGNATURE_SIZE
        collision_probs = 1 - miss_probs**num_children * (
            1 - extra_child_prob * (1 - miss_probs)
        )
    return next(
        n for n in count(1) if match_probs @ (1 - (1 - collision_probs) ** n) >= recall
    )


def _split_buckets(paths: DataFrame, threshold: float) -> DataFrame:
    """Extend each ``path`` with the set's MinHash value at each position its bucket samples."""
    uniform_hash = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    children = F.sequence(F.lit(1), F.floor(uniform_hash + 1 / threshold))
    position = F.pmod(F.xxhash64("path", "child"), F.lit(SIGNATURE_SIZE)).cast("int")
    minhash = F.substring("signature", 4 * position + 1, 4)
    return paths.withColumn("child", F.explode(children)).select(
        "doc_id", "signature", F.xxhash64("path", "child", minhash).alias("path")
    )


def _join_by_doc_id(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``table`` on doc_id, filtering it first to avoid shuffling unneeded wide rows."""
    filtered = filter_by_ids(table, rows.select("doc_id"))
    return rows.join(filtered.dropDuplicates(["doc_id"]), "doc_id")


def _brute_force_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Find each bucket's candidate pairs and yield an edge from every set to its component root."""
    min_matches = _min_signature_matches(threshold)
    for batch in batches:
        members = batch["members"].flatten()
        ids = members.field("doc_id").to_numpy()
        signatures = TextBuffer.of(members.field("signature")).data.view(np.uint32)
        signatures = signatures.reshape(-1, SIGNATURE_SIZE)
        offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        roots = ids.copy()
        for bucket in map(slice, offsets[:-1], offsets[1:]):
            match_counts = (signatures[bucket, None] == signatures[bucket]).sum(
                axis=2, dtype=np.uint8
            )
            candidate_pairs = np.nonzero(match_counts >= min_matches)
            roots[bucket] = ids[bucket][
                local_components(len(match_counts), *candidate_pairs)
            ]
        yield pa.record_batch({"root": roots, "doc_id": ids})


def _candidate_edges(
    signatures: DataFrame,
    duplicate_ids: DataFrame,
    threshold: float,
    recall: float,
    max_bucket: int,
) -> DataFrame:
    """Return edges that put both sets of every CPSJoin candidate pair in the same component."""
    roots = F.sequence(F.lit(1), F.lit(required_repetitions(threshold, recall)))
    paths = filter_by_ids(signatures, duplicate_ids, "left_anti").withColumn(
        "path", F.explode(roots)
    )
    small_buckets, oversized = [], None
    for num_splits in SPLITS_PER_ROUND:
        if oversized is not None:
            paths = _join_by_doc_id(oversized.select("doc_id", "path"), signatures)
        for _ in range(num_splits):
            paths = _split_buckets(paths, threshold)
        paths = paths.drop("signature")
        # Key buckets by a hash of their members so identical buckets are searched only once.
        bucket_stats = paths.groupBy("path").agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("root"),
            F.xxhash64(F.sum(F.xxhash64("doc_id").cast("decimal(28)"))).alias("bucket"),
        )
        buckets = materialize(
            lookup(paths, bucket_stats.where("size > 1"), "path", "inner")
        )
        small_buckets.append(
            buckets.where(F.col("size") <= max_bucket).select("bucket", "doc_id")
        )
        oversized = buckets.where(F.col("size") > max_bucket)
        if oversized.isEmpty():
            break
    bucket_rows = _join_by_doc_id(
        materialize(reduce(DataFrame.union, small_buckets).distinct()), signatures
    )
    members = F.sort_array(F.collect_list(F.struct("doc_id", "signature"))).alias(
        "members"
    )
    find_edges = partial(_brute_force_edges, threshold=threshold)
    edges = (
        bucket_rows.groupBy("bucket")
        .agg(members)
        .mapInArrow(find_edges, "root long, doc_id long")
    )
    return edges.union(oversized.select("root", "doc_id"))


def _build_shingle_incidence(
    strings: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle index, text index) pairs as two arrays."""
    hashes, offsets = shingles(strings, width)
    entries = np.sort(
        pd.factorize(hashes)[0] * len(strings) + offsets_to_row_indices(offsets)
    )
    return np.divmod(entries[run_offsets(entries)[:-1]], len(strings))


def jaccard_matrix(strings: pa.Array, width: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity for a bounded batch. Every text must have words."""
    num_texts, (columns, rows) = len(strings), _build_shingle_incidence(strings, width)
    set_sizes = np.bincount(rows, minlength=num_texts)
    # Skip shingles that occur in only one text, since they contribute to no intersection.
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = is_shared.cumsum()[columns[is_shared[columns]]] - 1
    intersections = np.zeros((num_texts, num_texts))
    offsets = run_offsets(columns // SHINGLES_PER_PRODUCT)
    for chunk in map(slice, offsets[:-1], offsets[1:]):
        chunk_columns = columns[chunk] % SHINGLES_PER_PRODUCT
        incidence = np.zeros((num_texts, chunk_columns[-1] + 1), np.float32)
        incidence[rows[chunk], chunk_columns] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _count_links(tile: pa.RecordBatch, width: int, threshold: float) -> pa.RecordBatch:
    """Count each set's links to sets in the ``opposite`` block, weighted by their ``copies``."""
    ids, blocks, opposite = (
        tile[name].to_numpy() for name in ("doc_id", "block", "opposite")
    )
    adjacency = (jaccard_matrix(tile["text"], width) >= threshold) & (
        opposite[:, None] == blocks
    )
    np.fill_diagonal(adjacency, False)
    links = adjacency @ tile["copies"].to_numpy()
    roots = ids[local_components(len(ids), *np.nonzero(np.triu(adjacency)))]
    return pa.record_batch({"root": roots, "doc_id": ids, "links": links}).filter(
        links > 0
    )


def _find_near_centroid(
    tile: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """Return sets within half the allowed distance of the sample's majority-vote centroid."""
    (columns, rows), in_sample = _build_shingle_incidence(
        tile["text"], width
    ), np.array(tile["in_sample"])
    centroid = 2 * np.bincount(columns, in_sample[rows]) > in_sample.sum()
    intersections = np.bincount(rows, centroid[columns])
    distances = 1 - intersections / (np.bincount(rows) + centroid.sum() - intersections)
    return tile.select(["doc_id"]).filter(
        (2 * distances < 1 - threshold - 1e-9) & ~in_sample
    )


def _map_tiles(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def apply_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(pa.concat_batches(list(group)))
            for _, group in iter_groups(batches, "tile")
        )

    # Near-duplicates compress so well that sizing partitions by shuffle bytes gives too few tasks.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "doc_id"
    )
    return rows.mapInArrow(apply_to_tiles, schema)


def _block_count_agg(condition: Column, max_block: int) -> Column:
    """Build an aggregate counting the bounded-size blocks needed by sets matching ``condition``."""
    shingle_count = F.sum(F.when(condition, F.col("n_shingles")))
    block_counts = F.count_if(condition) / max_block, shingle_count / MAX_BLOCK_SHINGLES
    return F.ceil(F.greatest(*block_counts))


def _with_core_flag(
    clusters: DataFrame, width: int, threshold: float, max_block: int
) -> DataFrame:
    """Add ``in_core``, flagging sets so near a large cluster's centroid that all must be linked."""
    large_clusters = clusters.groupBy("component").agg(
        _block_count_agg(F.lit(True), max_block).alias("blocks")
    )
    large_clusters = large_clusters.where("blocks > 1")
    if large_clusters.isEmpty():
        return clusters.withColumn("in_core", F.lit(False))
    members = lookup(clusters, large_clusters, "component", "inner")
    sample_rank = F.row_number().over(
        Window.partitionBy("component").orderBy(F.xxhash64("doc_id"))
    )
    sample = members.withColumn("draw", sample_rank).where(
        F.col("draw") <= CENTROID_SAMPLE_SIZE
    )
    columns = ("component", "doc_id", "text")
    block_expr = "pmod(xxhash64(doc_id), blocks) AS block"
    tiles = members.selectExpr(*columns, "false AS in_sample", block_expr)
    tiles = tiles.union(
        sample.selectExpr(*columns, "true", "explode(sequence(0, blocks - 1))")
    )
    tiles = tiles.withColumn("tile", F.xxhash64("component", "block"))
    find_core = partial(_find_near_centroid, width=width, threshold=threshold)
    core = materialize(_map_tiles(tiles, find_core, "doc_id long"))
    return clusters.join(
        core.withColumn("in_core", F.lit(True)), "doc_id", "left"
    ).fillna(False)


def _verify_clusters(
    clusters: DataFrame, width: int, threshold: float, max_block: int
) -> DataFrame:
    """Split each cluster into blocks and compare one block pair per tile, except core-to-core."""
    clusters = _with_core_flag(clusters, width, threshold, max_block)
    in_core = F.col("in_core")
    layout = clusters.groupBy("component").agg(
        _block_count_agg(~in_core, max_block).alias("outer_blocks"),
        _block_count_agg(in_core, max_block).alias("core_blocks"),
        F.min(F.when(in_core, F.col("doc_id"))).alias("core_root"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    clusters = lookup(clusters, layout, "component")
    # Outer blocks are numbered upward from 0, and core blocks downward from -1.
    hash_expr = "xxhash64(doc_id)"
    block_expr = f"if(in_core, -1 - pmod({hash_expr}, core_blocks), pmod({hash_expr}, outer_blocks))"
    opposite_expr = "explode(sequence(if(in_core, 0, -core_blocks), outer_blocks - 1))"
    tile = F.xxhash64(
        "component", F.least("block", "opposite"), F.greatest("block", "opposite")
    )
    tiles = (
        clusters.where("outer_blocks > 0")
        .selectExpr("*", f"{block_expr} AS block", f"{opposite_expr} AS opposite")
        .select(tile.alias("tile"), "doc_id", "block", "opposite", "copies", "text")
    )
    count_links = partial(_count_links, width=width, threshold=threshold)
    tile_links = _map_tiles(tiles, count_links, "root long, doc_id long, links long")
    core_links = clusters.where(in_core).selectExpr(
        "core_root", "doc_id", "core_copies - copies"
    )
    return tile_links.union(core_links)


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    max_bucket: int = 256,
    max_block: int = 512,
) -> DataFrame:
    """Return one row per doc_id with its ``class_id``, ``n_links`` and ``is_duplicate`` flag.

    Two documents are linked when their sets of ``width``-word shingles (lowercased and split on
    whitespace) have a Jaccard similarity of at least ``threshold``. ``n_links`` counts a document's
    links, including those to its exact duplicates. ``class_id`` is the smallest doc_id in the
    connected component; every other document in the class is flagged as a duplicate.

    Links have no false positives. In the worst case, a pair at the threshold in the largest buckets
    is found with probability ``recall``; other pairs are far more likely to be found.
    ``max_bucket`` and ``max_block`` limit how many sets a task compares at once and drop no data.

    A text with fewer than ``width`` words is a single shingle. Null texts and texts with no words
    have no links. Duplicate rows are counted once.
    """
    texts = select_texts(documents)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_signatures, width=width), schema)
    )
    members = sketches.select("doc_id", "digest", "n_shingles").distinct()
    shingle_sets = members.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    members = materialize(lookup(members, shingle_sets, "digest").drop("digest"))

    duplicate_ids = members.where("doc_id != set_id").select("doc_id")
    signatures = sketches.select("doc_id", "signature")
    edges = _candidate_edges(signatures, duplicate_ids, threshold, recall, max_bucket)
    clusters = (
        connected_components(edges).toDF("doc_id", "component").join(members, "doc_id")
    )
    verified = materialize(
        _verify_clusters(
            materialize(_join_by_doc_id(clusters, texts)), width, threshold, max_block
        )
    )

    classes = connected_components(verified.select("root", "doc_id")).toDF(
        "set_id", "component"
    )
    min_ids = classes.groupBy("component").agg(F.min("set_id").alias("first_id"))
    links = verified.groupBy(F.col("doc_id").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    linked = lookup(
        members, lookup(classes, min_ids, "component").join(links, "set_id"), "set_id"
    )
    class_id = F.coalesce("first_id", "set_id", "doc_id")
    return (
        texts.select("doc_id")
        .distinct()
        .join(linked, "doc_id", "left")
        .select(
            "doc_id",
            class_id.alias("class_id"),
            F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
            (class_id != F.col("doc_id")).alias("is_duplicate"),
        )
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the full row with the smallest doc_id in each class from ``near_duplicate_classes``."""
    classes = near_duplicate_classes(documents, **options)
    documents = documents.where(F.col("doc_id").isNotNull())
    deduplicated = filter_by_ids(
        documents,
        materialize(classes.where("is_duplicate").select("doc_id")),
        "left_anti",
    )
    ids_are_unique = documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    return deduplicated if ids_are_unique else deduplicated.dropDuplicates(["doc_id"])
