"""Access to a directory of Parquet tables and the inputs shared across queries."""

from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.models import TOP_CTR, TOP_VIEWS
from adrank.operators.counts import Grain, count_ads, count_traffic, count_views
from adrank.operators.events import EventLogs, filter_raw_date_range
from adrank.operators.rankings import union_rankings
from adrank.runtime import create_scratch_dir
from adrank.schemas import (
    ADS_VIEWS,
    ADVERTISERS,
    DAILY_PRODUCT_KEYS,
    PRODUCT_VIEWS,
    require_columns,
)
from adrank.sources.csv_files import write_csv
from adrank.sources.ledger import Ledger
from adrank.sources.serving import AtomicServingTables, FileServingTables, ServingTables

# Default dates for the queries.
RUN_DATE = date(2024, 5, 6)
FIRST_RUN = date(2024, 5, 2)
LAST_RUN = date(2024, 5, 22)
AS_OF = date(2024, 5, 7)


class Dataset:
    """A query's input tables (``<data_dir>/<name>.parquet``) and ``output`` directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = data_dir
        self._output = output
        self._output_lock = Lock()

    def table(self, name: str) -> DataFrame:
        """Read a table, raising an error if a required column is missing."""
        return require_columns(
            self.spark.read.parquet(f"{self.folder}/{name}.parquet"), name
        )

    def path(self, name: str) -> str:
        """Return the output path for ``name``. Concurrent writers share one output directory."""
        with self._output_lock:
            self._output = self._output or create_scratch_dir(self.spark, "output")
        return f"{self._output}/{name}"

    @cached_property
    def advertisers(self) -> DataFrame:
        """The list of active advertisers."""
        return self.table(ADVERTISERS)

    @cached_property
    def logs(self) -> EventLogs:
        """Both event logs and the list of active advertisers."""
        return EventLogs(
            self.table(ADS_VIEWS), self.table(PRODUCT_VIEWS), self.advertisers
        )

    @cached_property
    def published(self) -> DataFrame:
        """The raw published rankings of both models, with dates as unparsed strings."""
        return union_rankings(
            {
                TOP_CTR: self.table("published_ctr"),
                TOP_VIEWS: self.table("published_views"),
            }
        )

    @cached_property
    def requests(self) -> DataFrame:
        """The serving API's request log."""
        return self.table("api_requests")

    def ad_counts(self, by: Grain = DAILY_PRODUCT_KEYS) -> DataFrame:
        """Count active advertisers' impressions and clicks, by default per day and product."""
        return count_ads(self.table(ADS_VIEWS), self.advertisers, by)

    def view_counts(self, until: date | None = None) -> DataFrame:
        """Count active advertisers' views per day and product, skipping dates after ``until``."""
        views = self.table(PRODUCT_VIEWS)
        views = filter_raw_date_range(views, date.min, until) if until else views
        return count_views(views, self.advertisers)

    def traffic(
        self,
        by: Grain = DAILY_PRODUCT_KEYS,
        any_type: bool = False,
        until: date | None = None,
    ) -> DataFrame:
        """Count active advertisers' impressions, clicks and views (default: by day and product)."""
        logs = self.logs.between(date.min, until) if until else self.logs
        return count_traffic(logs, by, any_type=any_type)

    def delivery(self, feed: str) -> DataFrame:
        """Return the name and contents of each source file delivered for a feed."""
        return (
            self.table("source_files")
            .filter(F.col("feed") == feed)
            .select("file_name", "body")
        )

    def csv_copy(self, name: str) -> str:
        """Copy a table unchanged to CSV, the raw input format, and return the output path.

        Each file is small and read by a single task, so gzip does not reduce parallelism.
        """
        write_csv(self.table(name), self.path(f"raw/{name}"), compression="gzip")
        return self.path(f"raw/{name}")

    def serving_tables(self) -> ServingTables:
        """Return the serving tables in the output directory."""
        return ServingTables(self.spark, self.path("serving"))

    def serving_copy(self, atomic: bool = False) -> FileServingTables:
        """Return the serving tables in the output directory, seeded with the published rankings."""
        return self.seeded(self.published, atomic)

    def seeded(
        self, rankings: DataFrame, atomic: bool = False, rebalance: bool = True
    ) -> FileServingTables:
        """Return the serving tables, seeding them with ``rankings`` on the first run only."""
        tables_cls = AtomicServingTables if atomic else ServingTables
        tables = tables_cls(self.spark, self.path("serving"), rebalance=rebalance)
        seed_ledger = Ledger(self.spark, self.path("prepared"))
        if "serving" not in seed_ledger:
            tables.load(rankings)
            seed_ledger.add("serving")
        return tables
