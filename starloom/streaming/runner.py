"""Run a streaming query that passes each micro-batch of source rows to a merge function."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.operators.frames import literal_columns, union_by_name
from starloom.sources.schemas import SourceTable
from starloom.sources.store import Store
from starloom.sources.tables import Sources

LAYER = "stream"

# Maximum files per table per micro-batch, to limit rework if a job stops during a backlog.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``merge`` with each of ``tables`` overridden by its new rows.

    All tables share one query, so a single commit covers everything in a micro-batch.
    ``lookups`` build the DataFrames that ``merge`` derives from static sources. They are cached
    from a run's second batch onward, and Spark reuses them in each batch through plan matching.
    """

    name: str
    tables: Sequence[SourceTable]
    merge: Callable[[Sources, Store], None]
    lookups: Sequence[Callable[[Sources], DataFrame]] = ()

    def run(
        self,
        sources: Sources,
        store: Store,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """Poll at interval ``every``, e.g. '5 minutes'; if unset, process the backlog and stop."""
        stream_df = union_by_name(
            sources.stream(table, files_per_batch).select(
                "*", *literal_columns(_table=index)
            )
            for index, table in enumerate(self.tables)
        )
        cleanup, batch_counter = ExitStack(), count(1)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            if next(batch_counter) == 2:
                for build_lookup in self.lookups:
                    cleanup.callback(build_lookup(sources).persist().unpersist)
            self.merge(sources.substitute(self._by_table(batch_df)), store)

        with cleanup:
            query = (
                stream_df.writeStream.foreachBatch(process_batch)
                .option("checkpointLocation", f"{store.root}/_streams/{self.name}")
                .trigger(
                    **({"processingTime": every} if every else {"availableNow": True})
                )
                .start()
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _by_table(self, df: DataFrame) -> dict[SourceTable, DataFrame]:
        return {
            table: df.where(f"_table = {index}").select(
                StructType.fromDDL(table.schema).names
            )
            for index, table in enumerate(self.tables)
        }
