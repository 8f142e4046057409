"""Batch and streaming readers that apply each source table's declared schema."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from starloom.sources.schemas import SourceTable


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def _to_timestamp_ntz(data_type: DataType) -> DataType:
    """Normalise timestamp types to NTZ; source timestamps are UTC however they were written."""
    return TimestampNTZType() if data_type == TimestampType() else data_type


def _require_columns(table: SourceTable, schema: StructType, path: str) -> None:
    actual_types = {
        column.name: _to_timestamp_ntz(column.dataType) for column in schema
    }
    errors = [
        (
            f"{column.name} is {actual_types[column.name].simpleString()}, "
            f"not {column.dataType.simpleString()}"
            if column.name in actual_types
            else f"{column.name} is missing"
        )
        for column in StructType.fromDDL(table.schema)
        # Partition columns are encoded in the path rather than stored in the file.
        if actual_types.get(column.name) != column.dataType
        and f"/{column.name}=" not in path
    ]
    if errors:
        raise SchemaMismatchError(f"{path}: {'; '.join(errors)}")


def _read_file_schemas(
    spark: SparkSession, folder: str, columns: Collection[str]
) -> DataFrame:
    """Return each distinct file ``schema`` for ``columns``, with the first ``path`` that has it."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = []
            for path in batch["path"].to_pylist():
                schema = StructType()
                for column in pq.read_schema(path.replace("s3a://", "s3://", 1)):
                    if column.name in columns:
                        schema.add(column.name, from_arrow_type(column.type))
                schemas.append(schema.json())
            yield batch.append_column("schema", pa.array(schemas, pa.string()))

    paths_df = spark.read.load(folder, "binaryFile").selectExpr(
        "_metadata.file_path AS path"
    )
    footers_df = paths_df.mapInArrow(read_footers, "path string, schema string")
    return footers_df.groupBy("schema").agg(F.min("path").alias("path"))


@dataclass(frozen=True)
class Sources:
    """Source tables in a folder, each stored as a ``<name>.parquet`` file or directory.

    Tables listed in ``deduplicated`` are known to contain no duplicate rows.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[SourceTable, DataFrame] = field(default_factory=dict)
    conditions: Mapping[SourceTable, str] = field(default_factory=dict)
    deduplicated: Collection[SourceTable] = ()

    def path(self, table: SourceTable) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: SourceTable) -> DataFrame:
        df = self.substitutes.get(table)
        if df is None:
            df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return df.where(self.conditions[table]) if table in self.conditions else df

    def has_copies(self, table: SourceTable) -> bool:
        return table.may_repeat and table not in self.deduplicated

    def substitute(self, dfs: Mapping[SourceTable, DataFrame]) -> Sources:
        """Return a copy with the given tables overridden, e.g. by staged data or a micro-batch."""
        deduplicated = [table for table in self.deduplicated if table not in dfs]
        return replace(
            self, substitutes={**self.substitutes, **dfs}, deduplicated=deduplicated
        )

    def where(self, conditions: Mapping[SourceTable, str]) -> Sources:
        """Return a copy with per-table SQL filters applied in addition to any existing ones."""
        merged = {
            t: f"({self.conditions.get(t, 'true')}) AND ({conditions[t]})"
            for t in conditions
        }
        return replace(self, conditions={**self.conditions, **merged})

    def stream(self, table: SourceTable, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        reader = self.spark.readStream.schema(table.schema)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file when given a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    def verify(self, table: SourceTable) -> None:
        """Raise on a schema mismatch in any file, since Spark would read missing columns as null.

        Spark infers a table's schema from one file, so all Parquet footers are read on executors.
        """
        source_df = self.spark.read.parquet(self.path(table))
        if len(source_df.inputFiles()) > 1:
            columns = StructType.fromDDL(table.schema).names
            for schema, path in _read_file_schemas(
                self.spark, self.path(table), columns
            ).collect():
                _require_columns(table, StructType.fromJson(json.loads(schema)), path)
        _require_columns(table, source_df.schema, self.path(table))
