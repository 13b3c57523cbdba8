"""Base class for streaming jobs that buffer rows until event time advances past them."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from adrank.sources import storage
from adrank.streaming.runner import BatchPartitionedTable, run_foreach_batch


@dataclass(frozen=True)
class BufferedEventTimeJob(ABC):
    """Processes events in ``logged_at`` order and carries pending rows between batches.

    Pending rows are stored pre-aggregated in a table. Unlike streaming state, the table can be
    flushed when the stream ends, without a later event to advance the watermark.
    """

    advertisers: DataFrame
    path: str

    @abstractmethod
    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process one batch. Implementations must be idempotent."""

    def finish(self) -> None:
        """Mark the stream as permanently finished and finalize all pending rows."""
        storage.touch(self.advertisers.sparkSession, self._end_marker)
        last_batch_id = self._waiting.last_batch()
        self._settle_rest(self._waiting.read(last_batch_id), last_batch_id + 1)

    @property
    @abstractmethod
    def _waiting(self) -> BatchPartitionedTable:
        """The table of pending rows carried over from each batch to the next."""

    @abstractmethod
    def _settle_rest(self, pending: DataFrame, batch_id: int) -> None:
        """Write the results for all pending rows as a final batch."""

    def _drain(self, events: DataFrame) -> None:
        if storage.exists(self.advertisers.sparkSession, self._end_marker):
            raise RuntimeError(f"the stream under {self.path} has been finished")
        run_foreach_batch(events, self.update, f"{self.path}/checkpoint")

    def _table(self, name: str, schema: str) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.advertisers.sparkSession, f"{self.path}/{name}", schema
        )

    @property
    def _end_marker(self) -> str:
        return f"{self.path}/ended"
