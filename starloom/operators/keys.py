"""Deterministic surrogate keys that do not depend on partitioning or row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.ranking import with_preceding_total

# Number of interleaved key sequences. Changing it changes every key.
SEQUENCES = 1 << 16
GENERATION_BYTES = 3


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the highest key in use, or 0 for an empty table."""
    return df.agg(F.max(key_col)).first()[0] or 0


def _interleaved_key(
    natural_key: Sequence[str], order_by: Sequence[str], after: int
) -> Column:
    bucket = F.pmod(F.xxhash64(*natural_key), SEQUENCES)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*order_by))
        .cast("bigint")
    )
    return (row_number - 1) * SEQUENCES + bucket + (after + 1)


def with_keys(
    df: DataFrame, natural_key: Sequence[str], key_col: str, after: int = 0
) -> DataFrame:
    """Add unique integer surrogate keys greater than ``after``, possibly with gaps.

    Rows are bucketed by a hash of the natural key, and each bucket is numbered independently as
    one of many interleaved sequences. This takes one balanced shuffle and no global sort, and
    unlike a plain hash it cannot produce collisions.
    """
    return df.withColumn(key_col, _interleaved_key(natural_key, natural_key, after))


def with_stable_keys(
    df: DataFrame, natural_key: Sequence[str], key_col: str, existing_df: DataFrame
) -> DataFrame:
    """Reuse surrogate keys from ``existing_df`` and assign new rows keys above its maximum."""
    key_map = existing_df.groupBy(*natural_key).agg(F.min(key_col).alias(key_col))
    new_key = _interleaved_key(
        natural_key, [key_col, *natural_key], get_max_key(existing_df, key_col)
    )
    return lookup(df, key_map, natural_key, null_safe=True).withColumn(
        key_col, F.coalesce(key_col, new_key)
    )


def with_dense_keys(
    df: DataFrame, order_by: Sequence[Column], key_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive keys from ``after`` + 1, ordered by ``order_by``, which must be unique."""
    numbered = with_preceding_total(df, order_by, F.lit(1), key_col)
    return numbered.withColumn(key_col, F.col(key_col) + (after + 1))


def hash_key(grain: Sequence[str], generation: int = 0) -> Column:
    """Build a binary fact key that losslessly encodes the ``grain`` columns.

    Fact tables are too large to shuffle just to generate a key that is never used in joins.
    Unlike a true hash, this key cannot collide, and it compresses well because adjacent rows
    share most of its bytes. It is prefixed with the load's ``generation``, so later loads get
    higher keys.
    """
    # Length-prefix each value so that distinct rows never have the same encoding.
    encoded_parts = [
        f"unhex(hex(length(hex({column})))) || unhex(hex({column}))" for column in grain
    ]
    concat_args = ", ".join(f"coalesce({part}, X'00')" for part in encoded_parts)
    prefix = generation.to_bytes(GENERATION_BYTES, "big").hex()
    return F.expr(f"concat(X'{prefix}', {concat_args})")


def next_generation(df: DataFrame, key_col: str) -> int:
    """Return the next generation, whose ``hash_key`` values exceed all keys in ``df``."""
    return (
        int.from_bytes((get_max_key(df, key_col) or b"")[:GENERATION_BYTES], "big") + 1
    )
