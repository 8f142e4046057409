"""Parse downloaded semicolon-delimited files into typed rows.

A valid line must fully match its layout's regex. This is stricter than Spark's CSV parser, which
silently pads short lines, trims numbers and repairs stray quotes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import strict_date
from starloom.functions.money import RATE_TYPE
from starloom.functions.text import small_integer
from starloom.operators.states import get_latest_rows

_PLAIN_FIELD = r"([^;]*+)"
_QUOTABLE_FIELD = r'("(?:[^"]++|"")*+"|(?!")[^;]*+)'


class ParseResult(NamedTuple):
    """Successfully parsed rows, and rejected records with their rejection reasons."""

    rows: DataFrame
    problems: DataFrame


@dataclass(frozen=True)
class Field:
    """A column in a file. ``convert`` parses its raw text and returns null if it is invalid."""

    name: str
    convert: Callable[[Column], Column] = lambda text: text
    required: bool = True


@dataclass(frozen=True)
class FileLayout:
    """The positional schema for one kind of file; the first field is the key."""

    kind: str
    fields: Sequence[Field]
    quotable: bool


def _parse_rate(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A[0-9]{1,6}(\.[0-9]{1,6})?\z"), text.try_cast(RATE_TYPE)
    )


MUNICIPALITY_FILE = FileLayout(
    "municipality_csv",
    [
        Field("municipality_code"),
        Field("city"),
        Field("state_code"),
        Field("population", small_integer, required=False),
        Field("population_year", small_integer, required=False),
    ],
    quotable=True,
)
RATE_FILE = FileLayout(
    "fx_csv",
    [
        Field("rate_date", strict_date),
        Field("buy_rate", _parse_rate),
        Field("sell_rate", _parse_rate),
    ],
    quotable=False,
)


def _extract_data_lines(downloads_df: DataFrame, kind: str) -> DataFrame:
    """Split files into lines with 1-based line numbers, skipping headers and empty lines."""
    return (
        downloads_df.where(F.col("kind") == kind)
        .select(
            "file_id",
            "subject",
            F.posexplode(F.split("body", r"\r?\n")).alias("at", "line"),
        )
        .where("at > 0 AND line <> ''")
        .selectExpr("file_id", "subject", "at + 1 AS line_number", "line")
    )


def _split_fields(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Add a ``has_all_fields`` flag and one string column per field (null if empty)."""
    field_pattern = _QUOTABLE_FIELD if layout.quotable else _PLAIN_FIELD
    line_pattern = rf"\A{';'.join([field_pattern] * len(layout.fields))}\z"
    columns = [F.col("line").rlike(line_pattern).alias("has_all_fields")]
    for group_index, field in enumerate(layout.fields, start=1):
        text = F.regexp_extract("line", line_pattern, group_index)
        if layout.quotable:
            unquoted = F.regexp_replace(
                F.regexp_extract(text, r'(?s)"(.*)"', 1), '""', '"'
            )
            text = F.when(text.startswith('"'), unquoted).otherwise(text)
        columns.append(F.nullif(text, F.lit("")).alias(field.name))
    # A generator blocks predicate pushdown; with a projection, each filter would rerun the regex.
    return lines_df.select("*", F.inline(F.array(F.struct(*columns))))


def read_files(downloads_df: DataFrame, layout: FileLayout) -> ParseResult:
    """Parse all files of the layout's kind into typed rows, deduplicated by key.

    The valid row with the highest file ID, then the highest line number, is kept.
    """
    reason = F.when(~F.col("has_all_fields"), "wrong_fields")
    for field in layout.fields:
        text = F.col(field.name)
        should_validate = F.lit(True) if field.required else text.isNotNull()
        reason = reason.when(
            should_validate & field.convert(text).isNull(), f"bad_{field.name}"
        )
    lines_df = _split_fields(_extract_data_lines(downloads_df, layout.kind), layout)
    lines_df = lines_df.withColumn("reason", reason)

    order_columns = ["file_id", "line_number"]
    typed_columns = [
        field.convert(F.col(field.name)).alias(field.name) for field in layout.fields
    ]
    valid_df = lines_df.where("reason IS NULL").select(*typed_columns, *order_columns)
    rejected_df = lines_df.where("reason IS NOT NULL")
    return ParseResult(
        get_latest_rows(valid_df, [layout.fields[0].name], order_columns).drop(
            *order_columns
        ),
        rejected_df.select("file_id", "subject", "line_number", "line", "reason"),
    )
