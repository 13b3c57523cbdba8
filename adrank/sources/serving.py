"""The two serving tables that back recommendation requests."""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import or_
from threading import Lock
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import is_date_in
from adrank.models import MODELS, Model
from adrank.operators.events import split_dates
from adrank.operators.rankings import filter_by_model, union_rankings
from adrank.runtime import run_concurrently
from adrank.sources import storage
from adrank.sources.parquet import DatePartitionedTable, day_folder, read_partitions

# Partition dates per model. ``None`` represents rows without a valid date.
DatesByModel = Mapping[Model, Collection[date | None]]

# Only one job writes to the tables at a time, but it may commit from multiple threads.
_commit_lock = Lock()


class RankingStore(Protocol):
    """A Parquet or database store for rankings. Both models' rows share one DataFrame."""

    @property
    def spark(self) -> SparkSession:
        """The session used to read and write the tables."""

    def create(self) -> None:
        """Create both tables if they do not exist."""

    def read(self) -> DataFrame:
        """Return the union of both tables with a ``model`` column."""

    def append(self, rankings: DataFrame) -> None:
        """Append rankings. Not idempotent: repeating the call writes duplicates."""

    def replace(self, rankings: DataFrame, dates_by_model: DatesByModel) -> None:
        """Replace all rows for each model's given dates with the matching rows of ``rankings``."""

    def too_long(self, col_name: str) -> Column:
        """Return a predicate for values that exceed the column's maximum length."""


def serving_schema(model: Model) -> str:
    """Return a serving table's DDL schema. ``raw_date`` preserves invalid imported date strings."""
    metric_ddl = f"{model.metric} {model.metric_type}"
    return f"advertiser_id string, product_id string, {metric_ddl}, raw_date string, date date"


@dataclass(frozen=True)
class ServingTables:
    """A :class:`RankingStore` with one plain Parquet table per model, readable by any tool.

    Partitions are updated independently. Use ``AtomicServingTables`` for atomic updates.
    Disabling ``rebalance`` avoids a shuffle but writes more files per partition.
    """

    spark: SparkSession
    path: str
    rebalance: bool = True

    def table(self, model: Model) -> DatePartitionedTable:
        """Return the serving table for ``model``."""
        path = f"{self.path}/{model.table}"
        return DatePartitionedTable(
            self.spark, path, serving_schema(model), self.rebalance
        )

    def create(self) -> None:
        """Create both tables if they do not exist."""
        for model in MODELS:
            self.table(model).create()

    def read(self) -> DataFrame:
        """Read both tables. Filters on model and date prune the other tables and partitions."""
        return union_rankings({model: self.table(model).read() for model in MODELS})

    def load(self, rankings: DataFrame) -> None:
        """Import rankings, including invalid rows, overwriting the date partitions they cover."""
        self._write(rankings, MODELS, lambda model, df: self.table(model).overwrite(df))

    def append(self, rankings: DataFrame) -> None:
        """Append rankings to the serving tables."""
        self._write(rankings, MODELS, lambda model, df: self.table(model).append(df))

    def replace(self, rankings: DataFrame, dates_by_model: DatesByModel) -> None:
        """Replace only the given date partitions of each model."""

        def replace_partitions(model: Model, df: DataFrame) -> None:
            self.table(model).replace(df, dates_by_model[model])

        self._write(rankings, dates_by_model, replace_partitions)

    def too_long(self, col_name: str) -> Column:
        """Return a false literal, since Parquet strings have no length limit."""
        return F.lit(False)

    def _write(
        self,
        rankings: DataFrame,
        models: Iterable[Model],
        write_fn: Callable[[Model, DataFrame], None],
    ) -> None:
        df = split_dates(rankings)
        run_concurrently(
            self.spark,
            lambda model: write_fn(model, filter_by_model(df, model)),
            models,
        )


def collect_dates_by_model(df: DataFrame) -> dict[Model, set[date | None]]:
    """Collect the distinct dates per model. Cardinality is bounded regardless of row count."""
    model_dates = df.select("model", "date").distinct().collect()
    return {
        model: {row.date for row in model_dates if row.model == model.name}
        for model in MODELS
    }


def filter_by_model_dates(
    rankings: DataFrame, dates_by_model: DatesByModel
) -> DataFrame:
    """Filter rankings to the given dates for each model."""
    predicates = [
        (F.col("model") == model.name) & is_date_in(dates)
        for model, dates in dates_by_model.items()
    ]
    return rankings.filter(reduce(or_, predicates, F.lit(False)))


@dataclass(frozen=True)
class AtomicServingTables:
    """A :class:`RankingStore` that commits each write atomically across both tables.

    A write stages its partitions in new directories, then commits by adding a manifest that lists
    the directories for each partition of each table. Readers use only the latest manifest and
    files are immutable, so an interrupted write neither exposes partial results nor loses data.
    Disabling ``rebalance`` avoids a shuffle but writes more files per partition.
    """

    spark: SparkSession
    path: str
    rebalance: bool = field(default=True, kw_only=True)

    def exists(self) -> bool:
        """Return whether ``path`` contains atomic serving tables."""
        return storage.exists(self.spark, self._manifests)

    def create(self) -> None:
        """Create both tables if missing. Raise ``ValueError`` if ``path`` holds plain tables."""
        has_tables = any(
            storage.exists(self.spark, self._table(model)) for model in MODELS
        )
        if has_tables and not self.exists():
            raise ValueError(
                f"{self.path} holds plain serving tables; choose a new folder"
            )
        storage.create_dir(self.spark, self._manifests)

    def read(self) -> DataFrame:
        """Read a consistent snapshot of both tables as of the latest commit."""
        partitions = self._last_manifest()["days"]
        return union_rankings(
            {model: self._read(model, partitions[model.name]) for model in MODELS}
        )

    def load(self, rankings: DataFrame) -> None:
        """Import rankings, including invalid rows, overwriting the date partitions they cover."""
        write_id = self.stage(rankings)
        self._commit(
            write_id, {model: self._written_days(model, write_id) for model in MODELS}
        )

    def append(self, rankings: DataFrame) -> None:
        """Append rankings to the serving tables."""
        self._commit(self.stage(rankings), {})

    def replace(self, rankings: DataFrame, dates_by_model: DatesByModel) -> None:
        """Replace only the given date partitions with the matching rows of ``rankings``."""
        replaced_partitions = {
            model: map(day_folder, dates) for model, dates in dates_by_model.items()
        }
        self._commit(
            self.stage(
                filter_by_model_dates(split_dates(rankings), dates_by_model),
                dates_by_model,
            ),
            replaced_partitions,
        )

    def publish(self, publication_id: str, rankings: DataFrame) -> None:
        """Append ``rankings`` unless ``publication_id`` has already been committed."""
        if publication_id not in self._last_manifest()["published"]:
            self._commit(self.stage(rankings), {}, publication_id)

    def too_long(self, col_name: str) -> Column:
        """Return a false literal, since Parquet strings have no length limit."""
        return F.lit(False)

    def stage(self, rankings: DataFrame, models: Iterable[Model] = MODELS) -> str:
        """Stage rankings without making them visible to readers, and return the write ID."""
        self.create()
        write_id = f"w{uuid.uuid4().hex}"
        df = split_dates(rankings)

        def stage_model(model: Model) -> None:
            staging_dir = self._folder(model, write_id)
            schema = serving_schema(model)
            DatePartitionedTable(
                self.spark, staging_dir, schema, self.rebalance
            ).append(filter_by_model(df, model))

        run_concurrently(self.spark, stage_model, models)
        return write_id

    def _commit(
        self,
        write_id: str,
        replaced_partitions: Mapping[Model, Iterable[str]],
        publication_id: str | None = None,
    ) -> None:
        with _commit_lock:
            manifest = self._last_manifest()
            for model in MODELS:
                partitions = manifest["days"][model.name]
                for partition in replaced_partitions.get(model, ()):
                    partitions.pop(partition, None)
                for partition in self._written_days(model, write_id):
                    partitions.setdefault(partition, []).append(write_id)
            manifest["number"] += 1
            manifest["published"] += [publication_id] if publication_id else []
            draft_path = f"{self._manifests}/{write_id}.draft"
            storage.write_bytes(self.spark, draft_path, json.dumps(manifest).encode())
            storage.move(
                self.spark,
                draft_path,
                f"{self._manifests}/{manifest['number']:010d}.json",
            )

    def _last_manifest(self) -> dict:
        names = storage.list_dir(self.spark, self._manifests)
        if committed := [name for name in names if name.endswith(".json")]:
            return json.loads(
                storage.read_bytes(self.spark, f"{self._manifests}/{committed[-1]}")
            )
        return {
            "number": 0,
            "published": [],
            "days": {model.name: {} for model in MODELS},
        }

    def _written_days(self, model: Model, write_id: str) -> list[str]:
        names = storage.list_dir(self.spark, self._folder(model, write_id))
        return [name for name in names if name.startswith("date=")]

    def _read(self, model: Model, partitions: Mapping[str, list[str]]) -> DataFrame:
        partition_dirs = [
            f"{self._folder(model, write_id)}/{partition}"
            for partition in partitions
            for write_id in partitions[partition]
        ]
        df = read_partitions(
            self.spark, self._table(model), partition_dirs, serving_schema(model)
        )
        return df.drop("write")

    @property
    def _manifests(self) -> str:
        return f"{self.path}/manifests"

    def _table(self, model: Model) -> str:
        return f"{self.path}/{model.table}"

    def _folder(self, model: Model, write_id: str) -> str:
        return f"{self._table(model)}/write={write_id}"


# File-based serving tables. Unlike a database, they can store rows without a valid date.
FileServingTables = ServingTables | AtomicServingTables
