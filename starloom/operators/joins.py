"""Many-to-one joins that tolerate skewed join keys.

Adaptive query execution (AQE) splits an oversized shuffle partition across tasks and replicates
the matching partition of the other side. This acts as salting based on runtime sizes, applied only
to skewed keys. Spark silently skips the optimization if either side inherits its partitioning from
an upstream step, which these joins prevent. It also skips it if a downstream step would reuse the
join's partitioning, unless ``FORCE_SKEW_JOIN_SETTING`` is enabled for the session.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bitmaps import (
    word_bits_agg_sql,
    fits_broadcast,
    has_bit_sql,
    word_index_sql,
)
from starloom.operators.states import deduplicate
from starloom.session import FORCE_SKEW_JOIN_SETTING

# Number of buckets to split a batch's ID span into, and maximum number of ranges to cover its IDs.
ID_BUCKETS = 1 << 14
MAX_ID_RANGES = 32


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    where: str = "true",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, in which at most one row matches the key and ``where``.

    No broadcast is forced: Spark broadcasts ``lookup_df`` only if it is below the session's size
    threshold, and otherwise shuffles both sides. Also joining on the key's hash does not change the
    result, but gives ``lookup_df`` its own shuffle. Catalyst can still see that its key is unique,
    and so eliminates a left lookup whose columns are unused.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    key_aliases = {column: f"_matched_{column}" for column in key_cols}
    equality_op = "<=>" if null_safe else "="
    conditions = [
        f"{left} {equality_op} {right}" for left, right in key_aliases.items()
    ]
    key_type = dict(lookup_df.dtypes)[key_cols[-1]]
    conditions.append(
        f"hash(try_cast({key_cols[-1]} AS {key_type})) = hash({key_aliases[key_cols[-1]]})"
    )
    join_condition = F.expr(f"{' AND '.join(conditions)} AND ({where})")
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_parents(
    children: DataFrame,
    parents: DataFrame,
    key_col: str,
    child: str,
    has_copies: bool = False,
) -> DataFrame:
    """Left-join two large tables, such as line items to their headers.

    ``child`` identifies a row within one value of the integer ``key_col``. If ``has_copies`` is
    set, rows are deduplicated on those two columns. Neither side is ever broadcast.

    The children are shuffled only once: the result stays partitioned by ``key_col``, which is
    reused for deduplication and for counting parents downstream. If the session does not force skew
    joins, that would leave a hot key in one task, so deduplication runs first in its own shuffle.
    """
    if has_copies and children.sparkSession.conf.get(FORCE_SKEW_JOIN_SETTING) != "true":
        return join_parents(
            deduplicate(children, [key_col, child]), parents, key_col, child
        )
    # A computed join key forces a separate shuffle of the parents.
    non_key_cols = [column for column in parents.columns if column != key_col]
    parents = parents.selectExpr(f"{key_col} + 0 AS _parent", *non_key_cols).hint(
        "merge"
    )
    joined = children.join(parents, F.expr(f"{key_col} = _parent"), "left").drop(
        "_parent"
    )
    # After a skewed key is split, partial aggregation removes duplicates before the next shuffle.
    first_values = [
        F.first(column).alias(column) for column in joined.drop(key_col, child).columns
    ]
    return joined.groupBy(key_col, child).agg(*first_values) if has_copies else joined


def filter_referenced_members(
    dimension: DataFrame, key_col: str, fact: DataFrame, fk_cols: Sequence[str]
) -> DataFrame:
    """Return the dimension rows that ``fact`` references through any of ``fk_cols``.

    The fact table is first reduced to a bitmap of its integer keys, so multiple foreign keys need
    one scan and one equi-join instead of a join on an OR condition. The dimension is shuffled only
    if its key range is too wide for a broadcast bitmap.
    """
    fk_value = F.explode(F.array(*fk_cols)) if len(fk_cols) > 1 else F.col(fk_cols[0])
    min_key, max_key = (
        bound or 0 for bound in dimension.agg(F.min(key_col), F.max(key_col)).first()
    )
    bitmap = (
        fact.select(fk_value.alias("_used"))
        .where(F.col("_used").between(min_key, max_key))
        .groupBy(F.expr(f"{word_index_sql('_used')} AS _word"))
        .agg(F.expr(f"{word_bits_agg_sql('_used')} AS _bits"))
    )
    if fits_broadcast(max_key // 64 - min_key // 64 + 1):
        bitmap = F.broadcast(bitmap)
    is_referenced = F.expr(
        f"{word_index_sql(key_col)} = _word AND {has_bit_sql('_bits', key_col)}"
    )
    return dimension.join(bitmap, is_referenced, "left_semi")


def filter_by_id_ranges(
    existing_df: DataFrame, key_col: str, batch_df: DataFrame
) -> DataFrame:
    """Filter ``existing_df`` to ranges of the integer ``key_col`` that cover the batch's IDs.

    No matching row is dropped. The ranges exclude the widest gaps between the batch's IDs, so an
    old ID among new ones adds only a narrow range, and a scan of sorted files skips the rest.
    """
    ids = batch_df.select(key_col).dropna()
    min_id, max_id = ids.agg(F.min(key_col), F.max(key_col)).first()
    if min_id is None:
        return existing_df.where("false")
    buckets = ids.groupBy(
        F.shiftright(key_col, ((max_id - min_id) // ID_BUCKETS).bit_length())
    )
    bucket_ranges = sorted(
        row[1:] for row in buckets.agg(F.min(key_col), F.max(key_col)).collect()
    )
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bucket_ranges)
        if start - end > 1
    ]
    widest_gaps = sorted(
        nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_id, *chain.from_iterable(widest_gaps), max_id]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return existing_df.where(
        " OR ".join(
            f"({key_col} >= {lower}L AND {key_col} <= {upper}L)"
            for lower, upper in ranges
        )
    )


def filter_new_rows(
    batch_df: DataFrame, existing_keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_keys``, which has only key columns."""
    return lookup(
        batch_df,
        filter_by_id_ranges(existing_keys.toDF(*key_cols), key_cols[0], batch_df),
        key_cols,
        "left_anti",
    )
