"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block cell class_id count cuts digest end ids key kind label length order original path "
    "payload position rank rest score shingles size start value word"
).split()
EDGE_CASE_TEXTS = (None, "", " \t\n", "x", "ünï 𝒳 文字 !", "a\x00b")


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def create_corpus_df(
    spark: SparkSession, texts: Mapping | Iterable[tuple]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return table(spark, rows, "doc_id long, text string")


def generate_text(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def column(folder: str, table_name: str, key_column: str, value_column: str) -> dict:
    columns = pq.read_table(f"{folder}/{table_name}.parquet").to_pydict()
    return dict(zip(columns[key_column], columns[value_column], strict=True))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
