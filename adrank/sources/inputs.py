"""Read the inputs of a ranking run from Parquet, CSV or an event store."""

from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from adrank.operators.events import EventLogs
from adrank.runtime import run_concurrently
from adrank.schemas import ADS_VIEWS, ADVERTISERS, PRODUCT_VIEWS
from adrank.sources.csv_files import read_csv
from adrank.sources.event_store import EventStore
from adrank.sources.parquet import create_empty_df, read_or_empty


def read_input(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a ``*.parquet`` path or an event store, falling back to a CSV file or directory.

    Prefer an event store for large logs, since a run reads only the date partitions it needs.
    """
    suffix = PurePosixPath(path).suffix
    store = EventStore(spark, path)
    if suffix == ".parquet":
        return spark.read.parquet(path)
    if suffix != ".csv" and store.exists():
        return store.accepted()
    return read_csv(spark, path, multiline, quarantine_path)


@dataclass(frozen=True)
class InputSources:
    """Paths to both event logs and the list of active advertisers.

    ``multiline`` allows line breaks in CSV fields. A CSV record with extra fields fails the run
    unless a ``quarantine`` directory is set.
    """

    ads_views: str
    product_views: str
    advertisers: str
    multiline: bool = False
    quarantine: str | None = None

    def read(self, spark: SparkSession) -> EventLogs:
        """Read the inputs. If a required column is missing, raise before anything is written."""
        names = (ADS_VIEWS, PRODUCT_VIEWS, ADVERTISERS)
        paths = dict(zip(names, (self.ads_views, self.product_views, self.advertisers)))

        def read_source(name: str, quarantine_path: str | None = None) -> DataFrame:
            return read_input(spark, paths[name], self.multiline, quarantine_path)

        def read_with_quarantine(name: str) -> DataFrame:
            return read_source(name, f"{self.quarantine}/source={name}")

        validated_logs = EventLogs(*run_concurrently(spark, read_source, names))
        return (
            EventLogs(*run_concurrently(spark, read_with_quarantine, names))
            if self.quarantine
            else validated_logs
        )

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Return the ``text`` and ``source`` of each record quarantined by the last read."""
        schema = "text string, source string"
        if not self.quarantine:
            return create_empty_df(spark, schema)
        return read_or_empty(spark, self.quarantine, schema).drop("fault")
