"""Look up integer IDs without shuffling the input rows.

A packed lookup table stores 64 consecutive IDs per row as a bitmap word, alongside arrays of their
values. Sequential IDs then take a fraction of the memory they would in a plain broadcast join.
A table that is still too large, or whose IDs are too sparse, falls back to a regular join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bitmaps import (
    word_bits_agg_sql,
    fits_broadcast,
    has_bit_sql,
    bit_rank_sql,
    word_index_sql,
)
from starloom.operators.joins import lookup


@dataclass(frozen=True)
class LookupTable:
    """A ``table`` with an integer ID as its first column, followed by any fixed-width values."""

    table: DataFrame
    flag: str
    is_packed: bool = False

    def packed(self) -> LookupTable:
        """Return a copy that is marked packed if the IDs are unique and it can be broadcast."""
        key_col, *value_cols = self.table.columns
        num_words, num_rows, num_distinct_ids = (
            self.table.groupBy(F.expr(word_index_sql(key_col)))
            .agg(
                F.count(key_col).alias("entries"),
                F.expr(f"bit_count({word_bits_agg_sql(key_col)}) AS ids"),
            )
            .selectExpr("count(*)", "zeroifnull(sum(entries))", "zeroifnull(sum(ids))")
            .first()
        )
        return replace(
            self,
            is_packed=num_rows == num_distinct_ids
            and fits_broadcast(num_words, num_rows * len(value_cols)),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the value columns by ID and add ``flag``: true if matched, otherwise null."""
        key_col, *value_cols = self.table.columns
        if not self.is_packed:
            return lookup(df, self.table.withColumn(self.flag, F.lit(True)), key_col)
        entries_sql = (
            f"sort_array(collect_list(struct({', '.join(self.table.columns)})))"
        )
        packed_df = (
            self.table.dropna(subset=key_col)
            .groupBy(F.expr(f"{word_index_sql(key_col)} AS _word"))
            .agg(
                F.expr(f"{word_bits_agg_sql(key_col)} AS _bits"),
                *(
                    F.expr(f"{entries_sql}.{column} AS _all_{column}")
                    for column in value_cols
                ),
            )
        )
        rank_sql = bit_rank_sql("_bits", key_col)
        value_exprs = {
            **{column: f"get(_all_{column}, {rank_sql})" for column in value_cols},
            self.flag: "true",
        }
        return df.join(
            F.broadcast(packed_df), F.expr(f"{word_index_sql(key_col)} = _word"), "left"
        ).selectExpr(
            *df.columns,
            *(
                f"if({has_bit_sql('_bits', key_col)}, {value_exprs[name]}, NULL) AS {name}"
                for name in value_exprs
            ),
        )
