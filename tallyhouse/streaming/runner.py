"""Read an inbox directory as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.refresh import REFRESHED
from tallyhouse.jobs.writes import MAX_FOLDERS, compact
from tallyhouse.model.table import Table
from tallyhouse.sources.store import Draft, Store

# Superseded files are retained for this many versions so that in-flight readers can finish.
RETAINED_VERSIONS = 100


def read_inbox(
    spark: SparkSession,
    table: Table,
    path: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Recursively read Parquet files under ``path`` as a stream with the schema of ``table``."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``apply`` with a store draft and each micro-batch of ``rows``.

    The job's ``tables`` are created on first start, even if no data has arrived. ``seed`` runs on
    first start and after every full refresh to synchronize them with the warehouse.
    """

    name: str
    rows: DataFrame
    tables: Sequence[Table]
    apply: Callable[[Draft, DataFrame], None]
    seed: Callable[[Draft], None] | None = None

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, stop once caught up.

        A batch's writes and its ID are committed in one version, so an already committed batch is
        skipped if Spark replays it after a failure. The store holds the checkpoint and determines
        its name, so recreating the store also resets the stream.
        """
        start_version_key = f"{self.name}.began"
        last_batch_key = f"{self.name}.batch"
        if start_version_key not in store.current().marks:
            with store.change() as draft:
                draft.create_missing(*self.tables)
                self._seed_if_stale(draft)
                draft.marks.update(
                    {start_version_key: draft.version, last_batch_key: -1}
                )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > store.current().marks[last_batch_key]:
                with store.change() as draft:
                    self._seed_if_stale(draft)
                    self.apply(draft, batch_df)
                    for table in self.tables:
                        compact(draft, table, MAX_FOLDERS)
                    draft.marks[last_batch_key] = batch_id
                store.tidy(RETAINED_VERSIONS)

        checkpoint_path = store.folder.url(
            f"streams/{self.name}-{store.current().marks[start_version_key]}"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint_path)

    def catch_up(self, store: Store) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(store).awaitTermination()

    def _seed_if_stale(self, draft: Draft) -> None:
        seeded_version_key = f"{self.name}.seeded"
        refresh_version = draft.marks.get(REFRESHED, 0)
        if self.seed and draft.marks.get(seeded_version_key) != refresh_version:
            self.seed(draft)
            draft.marks[seeded_version_key] = refresh_version
