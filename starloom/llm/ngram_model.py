"""Train a trigram language model on a full corpus and use it to score documents.

The model keeps every trigram, so it grows with the corpus and is never loaded on a single machine.
It is partitioned into shards of roughly equal size, each stored as an Elias-Fano trie file in a
shared folder. A shard contains everything needed to score a word given one of its contexts. Scoring
shuffles each trigram to its shard, where a task memory-maps the file and emits one partial sum per
document.

Words are identified by 64-bit hashes, and none is replaced by an unknown token in the n-grams. As
an optimization that does not affect scores, the most frequent words are shuffled as small ids from
a broadcast vocabulary. The remaining (rare) words are shuffled as hashes and get shard-local ids.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import files
from starloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    iter_row_slices,
)
from starloom.llm.frames import iter_groups, materialize, select_texts
from starloom.llm.ngram_codes import END, RARE, START, WordCodes, sort_and_group_ngrams
from starloom.llm.ngram_trie import (
    COST_BITS,
    COST_UNITS_PER_LOG10,
    RareWords,
    Trie,
    quantise,
)
from starloom.llm.parcels import (
    MERGE_ENTRIES,
    SHUFFLE_BLOCK_SCHEMA,
    coalesce_blocks,
    receive,
    send,
    totals,
)
from starloom.llm.text import TextBuffer, rebatch_by_size
from starloom.session import new_work_dir

EOS_HASH = 0
# Additive smoothing: added to every word count and to one extra entry for all unseen words.
PSEUDO_COUNT = 0.5

BYTES_PER_BATCH = 4 << 20
LOOKUPS_PER_BATCH = 1 << 18

Batches = Iterator[pa.RecordBatch]


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the doc_ids, token hashes (including EOS) and document offsets of each batch."""
    for batch in rebatch_by_size(batches, size=BYTES_PER_BATCH):
        texts = TextBuffer.of(pc.ascii_lower(batch["text"]))
        words = texts.words()
        hashes = np.insert(
            texts.hashes(words).view(np.int64), words.offsets[1:], EOS_HASH
        )
        yield batch["doc_id"], hashes, words.offsets + np.arange(len(words.offsets))


def _count_words(batches: Batches) -> Batches:
    for _, hashes, _ in _tokenize_batches(batches):
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), names=["word", "count"]
        )


def _sum_document_costs(batches: Batches) -> Batches:
    for _, group_batches in iter_groups(batches, "to"):
        doc_costs = totals(
            (deltas.cumsum(), costs) for deltas, costs in receive(group_batches)
        )
        yield pa.record_batch(list(doc_costs), names=["doc_id", "cost"])


@dataclass(frozen=True)
class ShardLayout:
    """Executor-side model metadata: the vocabulary and the mapping of n-grams to shards.

    Each word owns a range of a cumulative token axis, sized by its count, and the axis is split
    into shards of ``tokens_per_shard``. A trigram maps into the range of its previous word, salted
    by a hash of the word before that. This spreads a very frequent word over many shards, each with
    a replica of its bigrams. Rare words share one range, in which each hashes to a single position.
    """

    folder: str
    tokens_per_shard: int
    hashes: Broadcast
    counts: Broadcast
    rare_words: int

    @property
    def _codes(self) -> WordCodes:
        return WordCodes(len(self.counts.value))

    def _line(self) -> np.ndarray:
        range_sizes = self.counts.value.copy()
        range_sizes[[START, END]] = range_sizes[END], 0
        return sizes_to_offsets(range_sizes)

    def size(self) -> int:
        return -(-int(self.counts.value.sum()) // self.tokens_per_shard)

    def masses(self) -> np.ndarray:
        """Return the smoothed count of each word id."""
        smoothed_counts = self.counts.value + PSEUDO_COUNT * (self.counts.value > 0)
        smoothed_counts[RARE] = self.counts.value[RARE] + PSEUDO_COUNT * (
            self.rare_words + 1
        )
        return smoothed_counts

    def _unigrams(self) -> np.ndarray:
        return np.maximum(self.masses(), PSEUDO_COUNT) / self.masses().sum()

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/shards/{shard_id:06d}.trie"

    def _trigrams(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the doc_id and encoded trigram of every token, one batch at a time."""
        vocabulary = pd.Index(self.hashes.value)
        for doc_ids, hashes, offsets in _tokenize_batches(batches):
            prev_word, prev2_word, word = trigrams = np.empty(
                (3, len(hashes)), np.int64
            )
            word[:] = vocabulary.get_indexer(hashes) + END
            np.copyto(word, hashes, where=word == RARE)
            for lagged, source in (prev_word, word), (prev2_word, prev_word):
                lagged[1:] = source[:-1]
                lagged[offsets[:-1]] = START
            yield doc_ids.to_numpy().repeat(np.diff(offsets)), trigrams

    def _locate(self, ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram, or of each bigram whose previous word is rare."""
        is_rare = self._codes.is_rare(ngrams[0])
        prev_word = np.where(is_rare, RARE, ngrams[0])
        fraction = (
            mix64(np.where(is_rare, ngrams[0], ngrams[0] << 32 ^ ngrams[1])) >> 40
        ) / (1 << 24)
        positions = bounds[prev_word] + (
            fraction * (bounds[prev_word + 1] - bounds[prev_word])
        ).astype(np.int64)
        return np.minimum(positions, bounds[-1] - 1) // self.tokens_per_shard

    def count_bigrams(self, batches: Batches) -> Batches:
        codes = self._codes
        for _, trigrams in self._trigrams(batches):
            bigrams, counts = codes.add_up(trigrams[::2])
            prev_word, word = bigrams
            # Bucket a word's successors into long runs, which compress well while limiting skew.
            # Co-locate bigrams ending in the same rare word so their counts sum to its word count.
            shuffle_keys = np.where(
                codes.is_rare(word), word, prev_word << 7 ^ word >> 14
            )
            yield codes.send(mix64(shuffle_keys) % self.size(), bigrams, counts)

    def copy_bigrams(self, batches: Batches) -> Batches:
        """Aggregate bigram counts and replicate them to every shard of their previous word.

        A bigram that ends in a rare word also carries that word's unigram count.
        """
        codes, bounds = self._codes, self._line()
        bigrams, counts = codes.totals(batches, 2)
        starts_rare, ends_rare = codes.is_rare(bigrams)
        rare_hashes, rare_counts = totals([(bigrams[1, ends_rare], counts[ends_rare])])
        word_counts = np.zeros_like(counts)
        word_counts[ends_rare] = rare_counts[
            np.searchsorted(rare_hashes, bigrams[1, ends_rare])
        ]

        prev_word = np.where(starts_rare, RARE, bigrams[0])
        first_shard = bounds[prev_word] // self.tokens_per_shard
        num_replicas = (
            (bounds[prev_word + 1] - 1) // self.tokens_per_shard - first_shard + 1
        )
        first_shard[starts_rare], num_replicas[starts_rare] = (
            self._locate(bigrams[:, starts_rare], bounds),
            1,
        )
        for start, end in iter_row_slices(
            sizes_to_offsets(num_replicas), MERGE_ENTRIES
        ):
            rows = start + offsets_to_row_indices(
                sizes_to_offsets(num_replicas[start:end])
            )
            shard_ids = concat_ranges(first_shard[start:end], num_replicas[start:end])
            yield codes.send(
                shard_ids, bigrams.take(rows, 1), counts[rows], word_counts[rows]
            )

    def count_trigrams(self, batches: Batches) -> Batches:
        codes, bounds = self._codes, self._line()
        for _, trigrams in self._trigrams(batches):
            trigrams, counts = codes.add_up(trigrams)
            yield codes.send(self._locate(trigrams, bounds), trigrams, counts)

    def _build(
        self, shard_batches: Batches, discount: float
    ) -> tuple[Trie, RareWords, int]:
        """Build one shard and return its trie, rare words and number of distinct trigrams."""
        codes = self._codes
        bigram_table, (trigrams, counts) = np.empty((4, 0), np.int64), codes.totals(
            [], 3
        )
        for ngram_order, ngram_batches in iter_groups(shard_batches, "order"):
            if ngram_order == 2:
                bigram_table = np.hstack(
                    [np.stack(columns) for columns in codes.receive(ngram_batches, 2)]
                )
            elif ngram_order == 3:
                trigrams, counts = codes.totals(ngram_batches, 3)
        bigrams, (bigram_counts, word_counts) = bigram_table[:2], bigram_table[2:]
        rare_hashes = np.union1d(
            bigrams[codes.is_rare(bigrams)], trigrams[codes.is_rare(trigrams)]
        )
        bigrams[:], trigrams = codes.numbered(bigrams, rare_hashes), codes.numbered(
            trigrams, rare_hashes
        )

        # A rare word that ends no bigram in this shard has no count; ``answer`` subtracts its cost.
        smoothed_counts = np.full(len(rare_hashes), PSEUDO_COUNT)
        ends_rare = codes.is_rare(bigrams[1])
        smoothed_counts[bigrams[1, ends_rare] - codes.listed] = (
            word_counts[ends_rare] + PSEUDO_COUNT
        )
        unigram_probs = np.append(
            self._unigrams(), smoothed_counts / self.masses().sum()
        )
        bigram_table[:] = bigram_table.take(sort_and_group_ngrams(bigrams)[0], 1)
        trie = Trie.of(
            unigram_probs, (bigrams, bigram_counts), (trigrams, counts), discount
        )
        return (
            trie,
            RareWords(rare_hashes, quantise(unigram_probs[codes.listed :])),
            len(counts),
        )

    def write(self, batches: Batches, discount: float) -> Batches:
        for shard_id, shard_batches in iter_groups(batches, "to"):
            trie, rare_words, num_trigrams = self._build(shard_batches, discount)
            with files.create(self._path(shard_id)) as file:
                trie.write(file)
                rare_words.write(file)
            yield pa.record_batch({"trigrams": [num_trigrams]})

    def ask(self, batches: Batches) -> Batches:
        """Route each token's trigram to its shard for lookup, run-length encoding the doc_ids."""

        def encode_columns(
            doc_ids: np.ndarray, trigrams: np.ndarray, indices: np.ndarray
        ) -> list[np.ndarray]:
            doc_ids, (ids, hashes) = doc_ids[indices], codes.split(
                trigrams.take(indices, 1)
            )
            offsets = run_offsets(doc_ids)
            return [
                np.diff(doc_ids[offsets[:-1]], prepend=0),
                np.diff(offsets),
                hashes,
                *ids,
            ]

        codes, bounds = self._codes, self._line()
        for doc_ids, trigrams in self._trigrams(batches):
            yield send(
                self._locate(trigrams, bounds),
                partial(encode_columns, doc_ids, trigrams),
            )

    def answer(self, batches: Batches, collectors: int) -> Batches:
        """Look up trigram costs and route per-document partial sums to ``collectors`` reducers.

        The sums exclude the unigram costs of rare words, because no shard has all of them.
        """

        def encode_columns(
            doc_ids: np.ndarray, costs: np.ndarray, indices: np.ndarray
        ) -> list[np.ndarray]:
            return [np.diff(doc_ids[indices], prepend=0), costs[indices]]

        codes = self._codes
        vocabulary_costs = quantise(self._unigrams())
        for shard_id, shard_batches in iter_groups(batches, "to"):
            with files.open_file(self._path(shard_id)) as file:
                trie, rare_words = Trie.read(file), RareWords.read(file)
            unigram_costs = np.concatenate([vocabulary_costs, rare_words.costs, [0]])
            lookups = (
                (deltas.cumsum(), run_lengths, *codes.join(ids, hashes))
                for deltas, run_lengths, hashes, *ids in receive(shard_batches)
            )
            for doc_ids, run_lengths, *word_columns in coalesce_blocks(
                lookups, LOOKUPS_PER_BATCH
            ):
                trigrams = codes.numbered(np.stack(word_columns), rare_words.hashes)
                order, offsets = sort_and_group_ngrams(trigrams)
                distinct, costs = trigrams.take(order[offsets[:-1]], 1), np.empty_like(
                    order
                )
                rare_costs = unigram_costs[distinct[2]] * codes.is_rare(distinct[2])
                costs[order] = (trie.costs(distinct, unigram_costs) - rare_costs)[
                    offsets_to_row_indices(offsets)
                ]
                costs = row_sums(costs, sizes_to_offsets(run_lengths))
                yield send(
                    mix64(doc_ids >> 6) % collectors,
                    partial(encode_columns, doc_ids, costs),
                )

    def tally(self, batches: Batches) -> Batches:
        """Compute each document's token count, in-vocabulary unigram stats and rare word hashes."""
        vocabulary = pd.Index(self.hashes.value)
        counts = self.counts.value.copy()
        counts[RARE] = 0
        log_masses = np.log10(counts + PSEUDO_COUNT)
        for doc_ids, hashes, offsets in _tokenize_batches(batches):
            ids = vocabulary.get_indexer(hashes) + END
            rare_offsets = sizes_to_offsets(row_sums(ids == RARE, offsets)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": np.diff(offsets),
                    "n_known": row_sums(counts[ids] > 0, offsets),
                    "log_mass": row_sums(log_masses[ids], offsets, np.float64),
                    "rare": pa.ListArray.from_arrays(rare_offsets, hashes[ids == RARE]),
                }
            )


@dataclass(frozen=True)
class NgramModel:
    """A trained model, consisting of the full word count table and the n-gram shards."""

    word_counts: DataFrame
    shards: ShardLayout

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model written to ``folder`` by a completed ``train_ngram_model`` run."""
        with files.open_file(f"{folder}/model.json") as file:
            metadata = json.loads(file.read())
        return cls.over(
            spark, folder, metadata["max_vocabulary"], metadata["tokens_per_shard"]
        )

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        folder: str,
        max_vocabulary: int,
        tokens_per_shard: int,
    ) -> NgramModel:
        """Create a model from stored word counts, assigning ids to the most frequent words.

        Words with the same count are either all included in the vocabulary or all excluded.
        """
        word_counts_df = spark.read.schema("word long, count long").parquet(
            f"{folder}/words"
        )
        words_df = word_counts_df.where(F.col("word") != EOS_HASH)
        is_eos = F.col("word") == EOS_HASH
        histogram = words_df.groupBy("count").agg(F.count("*").alias("words"))
        histogram = (
            histogram.orderBy(F.desc("count")).limit(max_vocabulary + 1).toArrow()
        )
        excluded_counts = histogram["count"].to_numpy()[
            histogram["words"].to_numpy().cumsum() > max_vocabulary
        ]
        is_rare = F.col("count") <= int(excluded_counts.max(initial=0))
        vocabulary = words_df.where(~is_rare).toArrow()
        vocabulary = vocabulary.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        num_rare_words, num_rare_tokens, num_eos = word_counts_df.agg(
            F.count_if(is_rare & ~is_eos),
            F.sum(F.when(is_rare & ~is_eos, F.col("count"))),
            F.sum(F.when(is_eos, F.col("count"))),
        ).first()
        hashes = np.append(EOS_HASH, vocabulary["word"].to_numpy())
        counts = np.append(
            [0, num_rare_tokens or 0, num_eos or 0], vocabulary["count"].to_numpy()
        )
        broadcast = spark.sparkContext.broadcast
        shards = ShardLayout(
            folder,
            tokens_per_shard,
            broadcast(hashes),
            broadcast(counts),
            num_rare_words,
        )
        return cls(word_counts_df, shards)


def train_ngram_model(
    documents: DataFrame,
    folder: str | None = None,
    discount: float = 0.9,
    max_vocabulary: int = 500_000,
    tokens_per_shard: int = 1_000_000,
) -> NgramModel:
    """Train a trigram model on ``documents`` (doc_id, text) and write it to a new ``folder``.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. Null text
    is treated as empty, and rows are not deduplicated. ``tokens_per_shard`` controls memory per
    task, and ``max_vocabulary`` limits the size of the broadcast vocabulary. Neither affects scores.
    """
    spark = documents.sparkSession
    texts_df = select_texts(documents)
    folder = folder or new_work_dir(spark)
    words_df = texts_df.mapInArrow(_count_words, "word long, count long")
    words_df.groupBy("word").agg(F.sum("count").alias("count")).write.parquet(
        f"{folder}/words"
    )
    metadata = {"max_vocabulary": max_vocabulary, "tokens_per_shard": tokens_per_shard}
    model = NgramModel.over(spark, folder, **metadata)

    shards = model.shards
    num_partitions = max(1, model.shards.size())
    bigrams_df = texts_df.mapInArrow(
        shards.count_bigrams, SHUFFLE_BLOCK_SCHEMA
    ).repartitionById(num_partitions, "to")
    bigrams_df = bigrams_df.mapInArrow(shards.copy_bigrams, SHUFFLE_BLOCK_SCHEMA)
    trigrams_df = texts_df.mapInArrow(shards.count_trigrams, SHUFFLE_BLOCK_SCHEMA)
    # An empty shard can still receive lookups for unseen words, so every shard needs a file.
    placeholders_df = spark.range(shards.size(), numPartitions=1).selectExpr(
        "int(id) `to`", "X'' data"
    )
    shard_stats_df = (
        bigrams_df.withColumn("order", F.lit(2))
        .union(trigrams_df.withColumn("order", F.lit(3)))
        .union(placeholders_df.withColumn("order", F.lit(0)))
        .repartitionById(num_partitions, "to")
        .sortWithinPartitions("to", "order")
        .mapInArrow(partial(shards.write, discount=discount), "trigrams long")
    )
    metadata |= {
        "discount": discount,
        "trigrams": shard_stats_df.agg(F.sum("trigrams")).first()[0] or 0,
    }
    with files.create(f"{folder}/model.json") as file:
        file.write(json.dumps(metadata).encode())
    return model


def _unigram_cost(count: Column, total_mass: float) -> Column:
    """Return the unigram cost of a word with the given count, matching ``quantise``."""
    cost = F.rint(-COST_UNITS_PER_LOG10 * F.log10((count + PSEUDO_COUNT) / total_mass))
    return F.least(cost.cast("long"), F.lit((1 << COST_BITS) - 1))


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return one row per doc_id, with the log10 probability of its full text as ``score``.

    ``base_score`` is the log10 probability under the unigram model alone. ``n_tokens`` is the
    document's token count, ``n_known`` the number of those seen in training, and ``train_tokens``
    the token count of the training corpus. Null or empty text is scored as a single EOS token. A
    model trained on no documents scores every document as 0.
    """
    texts_df = select_texts(documents)
    shards = model.shards
    num_reducers = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Any task can open any shard, so rebalancing can safely split the lookups of a skewed shard.
    costs_df = (
        texts_df.where(F.lit(shards.size() > 0))
        .mapInArrow(shards.ask, SHUFFLE_BLOCK_SCHEMA)
        .hint("rebalance", "to")
        .sortWithinPartitions("to")
        .mapInArrow(
            partial(shards.answer, collectors=num_reducers), SHUFFLE_BLOCK_SCHEMA
        )
        .repartition("to")
        .sortWithinPartitions("to")
        .mapInArrow(_sum_document_costs, "doc_id long, cost long")
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, log_mass double, rare array<long>"
    )
    token_stats_df = materialize(texts_df.mapInArrow(shards.tally, schema))
    total_mass = float(shards.masses().sum())
    unseen_cost = _unigram_cost(F.lit(0), total_mass)
    # ``tally`` treats all rare words as unseen, so correct for those that occurred in training.
    rare_corrections_df = (
        token_stats_df.select("doc_id", F.explode("rare").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("seen"),
            F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("more_mass"),
            F.sum(unseen_cost - _unigram_cost(F.col("count"), total_mass)).alias(
                "less_cost"
            ),
        )
    )
    joined_df = (
        token_stats_df.groupBy("doc_id")
        .agg(
            F.count("*").alias("rows"),
            *(F.max(name).alias(name) for name in ("n_tokens", "n_known", "log_mass")),
            F.max(F.size("rare")).alias("n_rare"),
        )
        .join(rare_corrections_df, "doc_id", "left")
        .join(costs_df, "doc_id", "left")
        .fillna(0)
    )
    mass_correction = F.col("more_mass") / F.col("rows")
    base_score = (
        F.col("log_mass") + mass_correction - F.col("n_tokens") * math.log10(total_mass)
    )
    scaled_score = (F.col("less_cost") - F.col("cost")) / F.col("rows") - F.col(
        "n_rare"
    ) * unseen_cost
    return joined_df.select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + seen DIV rows").alias("n_known"),
        F.lit(int(shards.counts.value.sum())).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (scaled_score / COST_UNITS_PER_LOG10).alias("score"),
    )
