"""Table storage with atomic multi-table commits.

Every write goes to a new folder, ``<root>/<layer>/<table>/load=<id>``, and becomes visible once
a commit references it. A commit can include any number of tables. A failed job therefore leaves
existing tables unchanged, and files are never removed during a read. The store deletes nothing:
``unused_folders`` lists the cleanup candidates for a retention job.

Delimited tables are for consumers that do not read the commit log. They are staged under
``_exports`` and renamed to the fixed path ``<root>/<layer>/<table>`` on publish. The previous
run's files are archived under ``_exports``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.states import get_latest_rows
from starloom.session import new_work_dir, run_concurrently
from starloom.sources import formats
from starloom.sources.commits import (
    CommitLog,
    glob_paths,
    qualify_path,
    archive_and_replace,
)
from starloom.sources.formats import PARQUET

log = logging.getLogger(__name__)

# Tombstone column: marks a change record that deletes its key from an upserted table.
DELETED = "is_deleted"

EXPORTS = "_exports/"

# Number of similarly sized folders that compaction merges into one.
FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class TableMetadata:
    """A table's storage location, schema and read settings.

    ``base`` is relative to the store root and contains ``folders``, listed oldest first. ``writes``
    counts the writes that produced them. ``condition`` and ``columns`` filter and project folders
    shared by several tables. If ``key`` is set, the folders hold change records, and the one with
    the highest ``sequence`` value per key is used. Files are sorted by ``sort_by`` for data skipping.
    """

    base: str
    schema: dict
    format: str = PARQUET
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    writes: int = 1
    description: str | None = None
    condition: str | None = None
    columns: Sequence[str] | None = None
    key: Sequence[str] = ()
    sequence: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def comments(self) -> dict[str, str | None]:
        """Comments by column name, including partition columns, which the data files omit."""
        return {
            field["name"]: field["metadata"].get("comment")
            for field in self.schema["fields"]
        }

    def part(self, condition: str | None, columns: Iterable[str]) -> TableMetadata:
        """Return metadata for a view over a subset of this table's partitions and columns."""
        return replace(self, condition=condition, columns=list(columns))


def _new_folder() -> str:
    # The letter prefix prevents Spark from inferring a numeric type for the ID.
    return f"load=x{uuid.uuid4().hex}"


class Store:
    """Tables named ``<layer>.<table>`` under one root. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, root: str, commits: str = "_commits"):
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self._commits = CommitLog(spark, f"{self.root}/{commits}")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Store:
        """Open the store at ``root``, defaulting to a new one in the cluster's shared folder."""
        if not root:
            root = new_work_dir(spark)
            log.info("trial run: tables go to %s", root)
        return cls(spark, root)

    def draft(self, name: str) -> Store:
        """Return a draft store under the same root; its tables are not visible until ``adopt``."""
        return Store(self.spark, self.root, f"_drafts/{name}")

    def adopt(self, draft: Store) -> None:
        """Publish all tables of a draft in a single commit, then clear the draft for reuse."""
        self.publish(draft.tables())
        draft._commits.append(lambda _: {})

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Yield a draft with a snapshot of all tables, and publish its changes on success."""
        draft = self.draft(uuid.uuid4().hex)
        snapshot = self.tables()
        draft.publish(snapshot)
        yield draft
        self.publish(
            {
                name: new
                for name, new in draft.tables().items()
                if new != snapshot.get(name)
            }
        )

    def __contains__(self, name: str) -> bool:
        return name in self._commits.head()[1]

    def tables(self) -> dict[str, TableMetadata]:
        """Return the metadata of all published tables, keyed by name."""
        return {
            name: TableMetadata(**entry)
            for name, entry in self._commits.head()[1].items()
        }

    def read(self, name: str) -> DataFrame:
        """Read a published table by name."""
        tables = self.tables()
        if name not in tables:
            raise LookupError(f"no table {name} is published under {self.root}")
        return self.scan(tables[name])

    def scan(self, table: TableMetadata) -> DataFrame:
        """Read a table from its metadata, whether or not it is published."""
        df = self._load(table)
        if table.key:
            df = df.where(f"NOT {DELETED}").drop(DELETED)
        return df.selectExpr(*table.columns) if table.columns else df

    def paths(self, table: TableMetadata) -> list[str]:
        return [f"{self.root}/{table.base}/{folder}" for folder in table.folders]

    def live_folders(self) -> set[str]:
        """Return the folders referenced by published tables."""
        return {path for table in self.tables().values() for path in self.paths(table)}

    def unused_folders(self) -> list[str]:
        """Return the folders that are superseded or belong to an unfinished job."""
        patterns = (f"{self.root}/{prefix}*/*/load=*" for prefix in ("", EXPORTS))
        folders = {
            folder for pattern in patterns for folder in glob_paths(self.spark, pattern)
        }
        return sorted(folders - self.live_folders())

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = PARQUET,
        sort_by: Sequence[str] = (),
    ) -> TableMetadata:
        """Write ``rows`` to a new folder, which is not visible to readers until published."""
        base = ("" if file_format == PARQUET else EXPORTS) + name.replace(".", "/")
        layout = {"partition_by": list(partition_by), "sort_by": list(sort_by)}
        table = TableMetadata(base, rows.schema.jsonValue(), file_format, **layout)
        return replace(table, folders=[self._save(table, rows)])

    def write_all(
        self, dfs: Mapping[str, DataFrame], file_format: str = PARQUET
    ) -> dict[str, TableMetadata]:
        """Write multiple tables concurrently."""
        write = partial(self.write, file_format=file_format)
        jobs = {name: partial(write, name, df) for name, df in dfs.items()}
        return run_concurrently(self.spark, jobs)

    def appended(self, name: str, increment: TableMetadata) -> TableMetadata:
        """Return metadata for ``name`` with ``increment`` appended, or ``increment`` if it is new."""
        existing = self.tables().get(name)
        if existing is None:
            return increment
        if (existing.base, existing.format) != (increment.base, increment.format):
            raise ValueError(
                f"{increment.base} cannot extend {name}, which lies in {existing.base}"
            )
        folders = [*existing.folders, *increment.folders]
        return self._compacted(
            replace(increment, folders=folders, writes=existing.writes + 1)
        )

    def upserted(
        self, name: str, changes_df: DataFrame, key: Sequence[str], sequence: str
    ) -> TableMetadata:
        """Write one insert, update or delete per key and return the updated metadata for ``name``.

        The change with the highest ``sequence`` takes precedence, so late and duplicate changes
        are safe. Only the changes are written; they are merged on read.
        """
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        increment = replace(
            self.write(name, changes_df), key=list(key), sequence=sequence
        )
        return self.appended(name, increment)

    def publish(
        self, tables: Mapping[str, TableMetadata], withdraw: Collection[str] = ()
    ) -> None:
        """Create or replace ``tables`` and unpublish those in ``withdraw`` in a single commit."""
        entries = {
            name: asdict(self._in_place(table)) for name, table in tables.items()
        }
        self._commits.append(
            lambda old: {n: old[n] for n in old if n not in withdraw} | entries
        )

    def replace(self, dfs: Mapping[str, DataFrame]) -> None:
        """Write tables and publish them in a single commit."""
        self.publish(self.write_all(dfs))

    def next_revision(self) -> int:
        """Return the next commit number, for use in ordering successive changes."""
        return self._commits.head()[0] + 1

    def _in_place(self, table: TableMetadata) -> TableMetadata:
        """Move a staged export to its fixed path; return any other table unchanged."""
        if not table.base.startswith(EXPORTS):
            return table
        (staged_path,), (layer, name) = self.paths(table), table.base.split("/")[1:]
        archive_path = f"{self.root}/{table.base}/{_new_folder()}"
        archive_and_replace(
            self.spark, staged_path, f"{self.root}/{layer}/{name}", archive_path
        )
        return replace(table, base=layer, folders=[name])

    def _save(self, table: TableMetadata, rows: DataFrame) -> str:
        folder = _new_folder()
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = formats.create_writer(rows, table.format).partitionBy(
            *table.partition_by
        )
        writer.save(f"{self.root}/{table.base}/{folder}")
        return folder

    def _load(self, table: TableMetadata) -> DataFrame:
        """Load the table's rows with all written columns, retaining tombstones."""
        schema = StructType.fromJson(table.schema)
        reader = formats.create_reader(self.spark, table.format).schema(schema)
        df = reader.load(self.paths(table), basePath=f"{self.root}/{table.base}")
        if table.condition:
            df = df.where(table.condition)
        if table.key and len(table.folders) > 1:
            df = get_latest_rows(df, table.key, [table.sequence])
        return df.selectExpr(*schema.names)

    def _compacted(self, table: TableMetadata) -> TableMetadata:
        """Compact the latest folders when the write count is a multiple of ``FOLDERS_PER_MERGE``.

        After n writes a table has O(log n) folders, and each row has been rewritten O(log n) times.
        """
        writes, num_folders = table.writes, 1
        while writes % FOLDERS_PER_MERGE == 0:
            writes //= FOLDERS_PER_MERGE
            num_folders += FOLDERS_PER_MERGE - 1
        if num_folders == 1:
            return table
        merged = self._save(
            table, self._load(replace(table, folders=table.folders[-num_folders:]))
        )
        return replace(table, folders=[*table.folders[:-num_folders], merged])
