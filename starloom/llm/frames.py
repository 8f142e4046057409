"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import run_offsets
from starloom.session import new_work_dir

# Writers buffer one row group in memory, and readers scan one per task.
ROW_GROUP_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 1_000_000
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit.

    Call this at the start of a job. Batches are allocated off-heap, and at Spark's default size
    the retained memory adds up to several hundred megabytes per executor.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, "3m")


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(rows: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` for rows with a non-null id; see ``sanitize_text``."""
    rows = rows.where(F.col("doc_id").isNotNull())
    return rows.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    path = new_work_dir(spark)
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the row count ``size`` is at most ``MAX_BROADCAST_ROWS``.

    Assumes narrow rows. Broadcasting avoids shuffling the wide rows on the other side of the join;
    larger inputs fall back to a shuffle join with the same result.
    """
    return F.broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose id is in the single-column table ``ids``, or exclude them with ``left_anti``.

    This triggers a count of ``ids``, so it should be materialized first.
    """
    (join_key,) = ids.columns
    ids = broadcast_if_small(ids, ids.count()).alias("ids")
    return rows.alias("rows").join(
        ids, F.col(f"rows.{join_key}") == F.col(f"ids.{join_key}"), how
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Yield (key value, batches) for each group in a partition already sorted by ``key``.

    Each group is streamed in batches, so it does not need to fit in memory.
    """

    def iter_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch.slice(start, end - start)

    for value, group in groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)
