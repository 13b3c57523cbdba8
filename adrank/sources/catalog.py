"""Serving tables registered as typed catalog tables, so they can be queried by name in SQL."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adrank.models import MODELS, Model
from adrank.operators.rankings import filter_by_model, union_rankings
from adrank.runtime import run_concurrently
from adrank.sources import storage


@dataclass(frozen=True)
class CatalogTables:
    """Both serving tables in one ``database``, with data files stored under ``location``."""

    spark: SparkSession
    database: str
    location: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.database, re.ASCII):
            raise ValueError(f"{self.database!r} is not a plain database name")

    def name(self, model: Model) -> str:
        """Return the qualified table name for a model."""
        return f"{self.database}.{model.table}"

    def create(self) -> None:
        """Create the database and both tables if they do not exist, preserving existing data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {_location_clause(self.location)}"
        )
        for model in MODELS:
            if not self.spark.catalog.tableExists(self.name(model)):
                self._create_table(model)

    def load(self, rankings: DataFrame) -> None:
        """Overwrite only the date partitions present in ``rankings``."""

        def overwrite_partitions(model: Model) -> None:
            table = self.name(model)
            model_df = filter_by_model(rankings, model).select(
                *self.spark.table(table).columns
            )
            sorted_df = model_df.hint("rebalance", "date").sortWithinPartitions(
                "date", "advertiser_id"
            )
            sorted_df.write.insertInto(table, overwrite=True)

        run_concurrently(self.spark, overwrite_partitions, MODELS)

    def read(self) -> DataFrame:
        """Return the union of both tables."""
        return union_rankings(
            {model: self.spark.table(self.name(model)) for model in MODELS}
        )

    def _create_table(self, model: Model) -> None:
        table_dir = f"{self.location}/{model.table}"
        storage.create_dir(self.spark, table_dir)
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name(model)} (
                advertiser_id STRING,
                product_id STRING,
                {model.metric} {model.metric_type},
                date DATE
            )
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY (date) {_location_clause(table_dir)}
            """)
        # Register existing partitions: without a persistent metastore, files outlive table metadata.
        self.spark.catalog.recoverPartitions(self.name(model))


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
