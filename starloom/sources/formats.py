"""File formats and read/write options for stored tables, extracts and reports."""

from __future__ import annotations

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

PARQUET = "parquet"
DELIMITED = "csv"

# Semicolon-delimited UTF-8 with a header, configured so that any string round-trips unchanged.
_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
# Facts are copied into marts and rewritten on every refresh, so high compression is worthwhile.
# Ascending IDs use delta encoding, which Parquet applies only when dictionary encoding is off.
# All tables use the same options because writers in the same JVM share encoding settings.
_ASCENDING_IDS = ("order_id", "line_id", "purchase_id")
_COMPRESSION = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "7",
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": "100000",
    **{f"parquet.enable.dictionary#{column}": "false" for column in _ASCENDING_IDS},
}
_WRITE_OPTIONS = {PARQUET: _COMPRESSION, DELIMITED: {**_CSV_OPTIONS, "lineSep": "\n"}}
# With a null sentinel that never occurs, an empty field reads as null and "" as an empty string.
_READ_OPTIONS = {
    PARQUET: {},
    DELIMITED: {
        **_WRITE_OPTIONS[DELIMITED],
        "multiLine": "true",
        "nullValue": "\0null\0",
    },
}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Return a reader that losslessly reads the output of ``create_writer``."""
    return spark.read.format(file_format).options(**_READ_OPTIONS[file_format])


def _cast_or_fail(field: StructField, path: str) -> Column:
    raw_value = F.col(field.name)
    error = F.raise_error(
        F.concat(F.lit(f"{path} has the invalid {field.name} "), raw_value)
    )
    cast_value = F.coalesce(raw_value.try_cast(field.dataType), error)
    return F.when(raw_value.isNotNull(), cast_value).alias(field.name)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read delimited files with one record per line, such as extracts, failing on malformed lines.

    Fields map to ``schema`` by position, regardless of header names. They are read as strings
    and then cast, because the CSV parser would otherwise read the decimal "1,5" as 15.
    """
    fields = StructType.fromDDL(schema)
    string_schema = ", ".join(f"{name} string" for name in fields.names)
    raw_df = spark.read.options(**_CSV_OPTIONS).schema(string_schema).csv(path)
    return raw_df.select(*(_cast_or_fail(field, path) for field in fields))
