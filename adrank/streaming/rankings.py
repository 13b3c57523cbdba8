"""Incrementally update daily rankings from an event stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from adrank.models import LIST_LENGTH, TOP_CTR, TOP_VIEWS, Model
from adrank.operators.changes import diff
from adrank.operators.counts import merge_daily_counts, sum_columns
from adrank.operators.rankings import count_events, rank_counts, union_all
from adrank.operators.skew import split_hot_keys, shuffles_sized_for
from adrank.runtime import (
    use_zstd_compression,
    allow_subset_key_copartitioning,
    materialize,
    use_small_scan_partitions,
)
from adrank.schemas import DAILY_PRODUCT_KEYS, LIST_KEYS, PRODUCT_KEYS, REQUIRED_COLUMNS
from adrank.sources import storage
from adrank.sources.parquet import (
    DatePartitionedTable,
    collect_distinct_dates,
    overwrite_and_read,
)
from adrank.streaming.runner import BatchPartitionedTable, run_foreach_batch

_KEY_SCHEMA = "date date, advertiser_id string, product_id string"
_COUNT_COLUMNS = {TOP_CTR: ("impressions", "clicks"), TOP_VIEWS: ("views",)}
_RANKING_COLUMN_TYPES = {
    TOP_CTR: {
        "impressions": "bigint",
        "clicks": "bigint",
        "ctr": "double",
        "list_rank": "int",
    },
    TOP_VIEWS: {"views": "bigint", "list_rank": "int"},
}


@dataclass(frozen=True)
class StreamingRankingJob:
    """Maintains one model's serving table from its event stream.

    Events may arrive arbitrarily late, so counts can never be evicted. They are therefore kept in
    a date-partitioned table rather than in streaming state. It has one row per date, advertiser and
    product, so a batch's read cost depends on the dates it affects, not on the number of earlier
    batches. With ``log_changes``, each batch's inserts, updates and deletes go to a change log.
    """

    model: Model
    advertisers: DataFrame
    path: str
    log_changes: bool = False
    k: int = LIST_LENGTH

    def consume(self, events: DataFrame) -> None:
        """Process the events that have arrived since the last call."""
        projected = events.select(*REQUIRED_COLUMNS[self.model.log])
        with use_small_scan_partitions(events.sparkSession):
            run_foreach_batch(projected, self.update, f"{self.path}/checkpoint")

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch into the counts and re-rank the affected dates. Retries are idempotent.

        Updated partitions are fully staged before either table is modified, so a batch that fails
        partway through an overwrite can recover from the staged data.
        """
        spark = self.advertisers.sparkSession
        # The next batch removes this marker when it overwrites the staged counts.
        staged_marker = f"{self.path}/pending/counts/_batch-{batch_id}"
        with use_small_scan_partitions(spark), use_zstd_compression(spark):
            if not storage.exists(spark, staged_marker):
                self._save_new_days(events, batch_id)
                storage.touch(spark, staged_marker)
            for name, table in {"lists": self._lists, "counts": self._counts}.items():
                staged = spark.read.schema(table.schema).parquet(
                    f"{self.path}/pending/{name}"
                )
                table.overwrite(staged)

    def lists(self) -> DataFrame:
        """Return the current rankings for all dates."""
        return self._lists.read().select(
            *DAILY_PRODUCT_KEYS, *_RANKING_COLUMN_TYPES[self.model]
        )

    def changes(self) -> DataFrame:
        """Return the change log. Replaying it in ``batch`` order rebuilds the rankings."""
        return self._changes.read()

    def _save_new_days(self, events: DataFrame, batch_id: int) -> None:
        batch_counts = self._count(events)
        dates = collect_distinct_dates(batch_counts)
        aggregates = sum_columns(*_COUNT_COLUMNS[self.model])
        merged_counts = merge_daily_counts(
            self._counts.read(dates), batch_counts, *aggregates
        )
        counts = overwrite_and_read(merged_counts, f"{self.path}/pending/counts")
        # Each ranking's rows are colocated, so the top-k limit applies before the shuffle. Ranking
        # whole dates therefore shuffles fewer rows than joining to select the affected rankings.
        with shuffles_sized_for(counts):
            new_rankings = overwrite_and_read(
                rank_counts(self.model, counts, self.k), f"{self.path}/pending/lists"
            )
            if self.log_changes:
                self._log_changes(self._lists.read(dates), new_rankings, batch_id)

    def _count(self, events: DataFrame) -> DataFrame:
        """Materialize a batch's counts, clustered by product key to shrink the merge shuffle."""
        # The batch DataFrame belongs to the streaming query's cloned session.
        spark = events.sparkSession
        with use_zstd_compression(spark), allow_subset_key_copartitioning(
            spark
        ), shuffles_sized_for(events):
            splits = split_hot_keys(events, *PRODUCT_KEYS, "date")
            counts = union_all(
                count_events(self.model, split, self.advertisers) for split in splits
            )
            return materialize(counts.sortWithinPartitions(*PRODUCT_KEYS))

    def _log_changes(
        self, old_rankings: DataFrame, new_rankings: DataFrame, batch_id: int
    ) -> None:
        """Log the snapshot diff. Shuffle by ranking, since each is small and compresses well."""
        snapshots = (df.repartition(*LIST_KEYS) for df in (old_rankings, new_rankings))
        changes = diff(
            *snapshots, DAILY_PRODUCT_KEYS, list(_RANKING_COLUMN_TYPES[self.model])
        )
        with allow_subset_key_copartitioning(changes.sparkSession):
            self._changes.write(batch_id, changes)

    @property
    def _counts(self) -> DatePartitionedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS[self.model])
        spark = self.advertisers.sparkSession
        schema = f"{_KEY_SCHEMA}, {counts_ddl}"
        return DatePartitionedTable(
            spark, f"{self.path}/counts", schema, rebalance=False
        )

    @property
    def _lists(self) -> DatePartitionedTable:
        spark = self.advertisers.sparkSession
        schema = f"{_KEY_SCHEMA}, {self._listed_schema}"
        return DatePartitionedTable(
            spark, f"{self.path}/lists", schema, rebalance=False
        )

    @property
    def _changes(self) -> BatchPartitionedTable:
        value_type = f"struct<{self._listed_schema}>"
        schema = f"{_KEY_SCHEMA}, change string, old {value_type}, new {value_type}"
        return BatchPartitionedTable(
            self.advertisers.sparkSession, f"{self.path}/changes", schema
        )

    @property
    def _listed_schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in _RANKING_COLUMN_TYPES[self.model].items()
        )
