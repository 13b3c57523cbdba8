"""An incrementally loaded, typed event table with a quarantine for invalid events."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank.functions.dates import format_day
from adrank.operators.events import OK
from adrank.sources import storage
from adrank.sources.ledger import validate_path_segment
from adrank.sources.parquet import partition_writer, read_or_empty


@dataclass(frozen=True)
class EventStore:
    """Stores valid events by date under ``shelf=accepted`` and the rest under ``shelf=quarantine``.

    Both partitions are written in a single pass. Each load has its own subpartition per date, so
    rewriting a load is idempotent, while a new load appends its late events to existing dates.
    With ``rebalance`` disabled, each task writes the events it read, one file per date. This avoids
    a shuffle and adds few files if the log is roughly in chronological order.
    """

    spark: SparkSession
    path: str
    rebalance: bool = True

    def write(self, events: DataFrame, load: str) -> None:
        """Write events that have ``verdict``, ``date`` and ``raw_date`` columns.

        Quarantined rows are not partitioned by date; they keep the date string in ``raw_date``.
        """
        is_accepted = F.col("verdict") == OK
        date_text = F.coalesce("raw_date", format_day(F.col("date")))
        output_df = events.withColumns(
            {
                "shelf": F.when(is_accepted, "accepted").otherwise("quarantine"),
                "date": F.when(is_accepted, F.col("date")),
                "raw_date": F.when(~is_accepted, date_text),
                "load": F.lit(validate_path_segment(load)),
            }
        )
        if not self.exists():
            # Persist the schema in a zero-row file so that empty partitions can still be read.
            output_df.drop("shelf").limit(0).write.mode("overwrite").parquet(
                self._schema_folder
            )
        partition_columns = ("shelf", "date", "load")
        partition_writer(
            output_df, *partition_columns, order=(), rebalance=self.rebalance
        ).parquet(self.path)

    def exists(self) -> bool:
        """Return whether any load, even an empty one, has initialized the store's schema."""
        return storage.exists(self.spark, f"{self._schema_folder}/_SUCCESS")

    def accepted(self) -> DataFrame:
        """Return the events that passed validation. Filters on ``date`` use partition pruning."""
        return self._shelf("accepted").drop("verdict", "raw_date")

    def quarantined(self) -> DataFrame:
        """Return the events that failed validation, with their ``verdict`` and ``raw_date``."""
        return self._shelf("quarantine").drop("date")

    def read(self) -> DataFrame:
        """Return both accepted and quarantined events. ``date`` is null for quarantined rows."""
        return self._shelf("accepted").unionByName(self._shelf("quarantine"))

    def _shelf(self, partition_value: str) -> DataFrame:
        df = read_or_empty(
            self.spark, f"{self.path}/shelf={partition_value}", self._schema
        )
        data_columns = [f"`{column}`" for column in df.drop("date", "load").columns]
        return df.select(*data_columns, "date")

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self._schema_folder).schema

    @property
    def _schema_folder(self) -> str:
        return f"{self.path}/_schema/columns"
