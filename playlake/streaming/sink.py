"""Apply micro-batches to lake tables with exactly-once semantics.

Events can arrive a week late, so these jobs do not use watermarks, which would drop them. Small running
aggregates use Spark's state store. State that grows with the log is kept in date-partitioned tables
instead, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.schemas import Table
from playlake.sources.changes import Transaction, changing
from playlake.sources.lake import Lake
from playlake.sources.tuning import (
    tune_state_store,
    tune_folder_listing,
    tune_small_file_reads,
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its target ``tables``, and the function that merges each micro-batch into them.

    ``parameters`` holds the settings that determine the tables' contents; restarting with different values fails.
    ``large_state`` keeps state on disk in RocksDB. The job's result is the first table unless ``read`` is provided.
    """

    stream: DataFrame
    tables: tuple[Table, ...]
    merge: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"
    parameters: dict[str, int] = field(default_factory=dict)
    large_state: bool = False
    read: Callable[[Lake], DataFrame] | None = None

    def start(self, lake: Lake, *, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in ``lake``.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all
        available data and stops. Spark replays interrupted batches, so the lake's journal is checked
        to skip any that have already been applied.
        """
        checkpoint_dir = f"{lake.root}/_streams/{self.tables[0].name}"
        self._pin_parameters(lake, f"{checkpoint_dir}/parameters.json")

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            txn_name = (
                f"{lake.files.read_json(f'{checkpoint_dir}/metadata')['id']}-{batch_id}"
            )
            with changing(lake, *self.tables, name=txn_name) as txn:
                if lake.journal.is_applied(txn_name):
                    # A stateful batch must be fully consumed for its state to be committed.
                    batch.write.format("noop").mode("append").save()
                else:
                    self.merge(txn, batch)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            apply_batch
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with tune_state_store(lake.spark) if self.large_state else nullcontext():
            return writer.option("checkpointLocation", checkpoint_dir).start()

    def run(self, lake: Lake, *, every: str | None = None) -> None:
        """Start the query with settings tuned for many small files and block until it terminates."""
        with tune_small_file_reads(lake.spark), tune_folder_listing(lake.spark):
            self.start(lake, every=every).awaitTermination()

    def catch_up(self, lake: Lake) -> DataFrame:
        """Process all available data and return the resulting table."""
        self.run(lake)
        return self.read(lake) if self.read else lake.read_or_empty(self.tables[0])

    def _pin_parameters(self, lake: Lake, path: str) -> None:
        saved_params = lake.files.read_json(path)
        if saved_params is None:
            lake.files.create_json(path, self.parameters)
        elif saved_params != self.parameters:
            raise ValueError(
                f"{self.tables[0].name} was begun with {saved_params}, and can't go on with {self.parameters}"
            )
