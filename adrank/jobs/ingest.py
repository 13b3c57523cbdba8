"""Ingest raw logs and delivered files into typed tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.values import is_non_empty
from adrank.operators.events import (
    BAD_DATE,
    OK,
    get_active_ids,
    with_listed_flag,
    is_impression_or_click,
    validate_dates,
    split_dates,
)
from adrank.operators.rankings import union_all
from adrank.operators.skew import shuffles_sized_for
from adrank.runtime import materialize
from adrank.schemas import (
    ADS_VIEWS,
    ADVERTISERS,
    LOGS,
    REQUIRED_COLUMNS,
    require_columns,
)
from adrank.sources import deliveries
from adrank.sources.event_store import EventStore
from adrank.sources.inputs import InputSources
from adrank.sources.ledger import Ledger, run_once
from adrank.sources.parquet import read_or_empty


def profile_inputs(spark: SparkSession, inputs: InputSources) -> DataFrame:
    """Read the three inputs as a run would and profile each column.

    Use this before a run to check that the files load and to inspect their contents. ``row_count``
    and ``rejected_count`` are per source; null and distinct counts are per column.
    """
    logs = inputs.read(spark)
    sources = {log_name: logs.log(log_name) for log_name in LOGS} | {
        ADVERTISERS: logs.advertisers
    }

    def profile_source(source_name: str) -> DataFrame:
        source_df = sources[source_name]
        string_casts = ", ".join(
            f"string(c{index})" for index in range(len(source_df.columns))
        )
        renamed_df = source_df.toDF(
            *(f"c{index}" for index in range(len(source_df.columns)))
        )
        stats_df = (
            renamed_df.selectExpr(
                f"posexplode(array({string_casts})) AS (place, value)"
            )
            .groupBy("place", "value")
            .count()
            .groupBy("place")
            .agg(
                F.expr("sum(count) AS row_count"),
                F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
                F.expr("count(value) AS distinct_count"),
            )
        )
        # A high-cardinality column, such as an index, can have one distinct value per row.
        with shuffles_sized_for(source_df):
            stats_df = materialize(stats_df)
        header = F.posexplode(F.lit(source_df.columns)).alias("place", "column_name")
        columns_df = spark.range(1).select(F.lit(source_name).alias("source"), header)
        return columns_df.join(stats_df, "place", "left")

    rejected_counts_df = (
        inputs.quarantined(spark)
        .groupBy("source")
        .agg(F.expr("count(*) AS rejected_count"))
    )
    count_columns = ["row_count", "rejected_count", "null_count", "distinct_count"]
    profiles_df = (
        union_all(map(profile_source, sources))
        .join(rejected_counts_df, "source", "left")
        .fillna(0, count_columns)
    )
    return profiles_df.selectExpr(
        "source", "place + 1 AS position", "column_name", *count_columns
    )


def archive_log(
    log_name: str, events_df: DataFrame, store: EventStore, load_id: str
) -> None:
    """Store a raw log as is, partitioned by date, quarantining only rows without a valid date."""
    store.write(validate_dates(require_columns(events_df, log_name)), load_id)


def validate_log(
    log_name: str,
    events_df: DataFrame,
    advertisers_df: DataFrame,
    store: EventStore,
    load_id: str,
) -> None:
    """Store rows that are valid for ranking; quarantine the rest with their first failed check."""
    flagged_df = with_listed_flag(
        split_dates(require_columns(events_df, log_name)), advertisers_df
    )
    is_valid_type = (
        is_impression_or_click().eqNullSafe(True)
        if log_name == ADS_VIEWS
        else F.lit(True)
    )
    validation_status = (
        F.when(~is_non_empty("advertiser_id"), "missing_advertiser")
        .when(~is_non_empty("product_id"), "missing_product")
        .when(F.col("date").isNull(), BAD_DATE)
        .when(~is_valid_type, "unknown_type")
        .when(~F.col("listed"), "inactive_advertiser")
        .otherwise(OK)
    )
    store.write(
        flagged_df.withColumn("verdict", validation_status).drop("listed"), load_id
    )


def ingest_files(
    log_name: str, files_df: DataFrame, store: EventStore, load_id: str
) -> None:
    """Parse and store delivered event files, keeping the raw text of quarantined lines."""
    lines_df = split_dates(deliveries.parse_lines(files_df, REQUIRED_COLUMNS[log_name]))
    validated_df = deliveries.reject(lines_df, F.col("date").isNull(), BAD_DATE)
    store.write(deliveries.drop_accepted_text(validated_df), load_id)


def ingest_new_files(
    log_name: str, files_df: DataFrame, store: EventStore, journal_path: str
) -> None:
    """Ingest each delivered file exactly once, even across reruns and failures.

    Each load first records its file names in the journal. If it is interrupted, the next run
    completes it with the same files before picking up new ones.
    """
    spark = store.spark
    loaded_files_path = f"{journal_path}/loaded_files"

    def find_new_files() -> DataFrame:
        loaded_files_df = read_or_empty(
            spark, loaded_files_path, "file_name string, load string"
        )
        return files_df.select("file_name").join(
            loaded_files_df, "file_name", "left_anti"
        )

    def ingest_batch(load_id: str, new_files_df: DataFrame) -> None:
        if store.exists() and new_files_df.isEmpty():
            return
        ingest_files(
            log_name,
            files_df.join(new_files_df, "file_name", "left_semi"),
            store,
            load_id,
        )
        new_files_df.write.mode("overwrite").parquet(
            f"{loaded_files_path}/load={load_id}"
        )

    run_once(
        spark, journal_path, f"files-{uuid.uuid4().hex}", find_new_files, ingest_batch
    )


@dataclass(frozen=True)
class AdvertiserList:
    """The stored list of active advertisers, with each delivery's rejected lines and changes."""

    spark: SparkSession
    path: str

    def create(self, advertisers_df: DataFrame) -> None:
        """Write the initial advertiser list if none exists."""
        advertisers_df.select("advertiser_id").write.mode("ignore").parquet(
            self._current
        )

    def read(self) -> DataFrame:
        """Return the current advertiser list."""
        return read_or_empty(self.spark, self._current, "advertiser_id string")

    def refresh(self, files_df: DataFrame, delivery_id: str | None = None) -> DataFrame:
        """Overwrite the list with the ids in ``files_df``, once per ``delivery_id``.

        If ``delivery_id`` is omitted, the files count as a new delivery unless they match the last
        one. Returns every id in the old or new list with its ``change``: added, removed or kept.
        """
        delivery_id = delivery_id or self._name_of(files_df)

        def compute_changes() -> DataFrame:
            lines_df = materialize(
                deliveries.parse_lines(files_df, REQUIRED_COLUMNS[ADVERTISERS])
            )
            deliveries.keep_rejects(lines_df, f"{self.path}/rejects", delivery_id)
            old_df = get_active_ids(self.read()).withColumn("is_new", F.lit(False))
            new_df = get_active_ids(deliveries.accepted(lines_df)).withColumn(
                "is_new", F.lit(True)
            )
            change_expr = (
                "IF(bool_and(is_new), 'added', IF(bool_or(is_new), 'kept', 'removed'))"
            )
            return (
                old_df.union(new_df)
                .groupBy("advertiser_id")
                .agg(F.expr(change_expr).alias("change"))
            )

        def overwrite_list(_: str, changes_df: DataFrame) -> None:
            active_df = changes_df.filter("change != 'removed'").select("advertiser_id")
            active_df.write.mode("overwrite").parquet(self._current)

        return run_once(
            self.spark,
            f"{self.path}/journal",
            delivery_id,
            compute_changes,
            overwrite_list,
        )

    def _name_of(self, files_df: DataFrame) -> str:
        """Get or create a ``<sequence>-<hash>`` delivery id, so older lists can be redelivered."""
        digest = files_df.selectExpr(
            "hex(nvl(bit_xor(xxhash64(file_name, body)), 0))"
        ).first()[0]
        ledger = Ledger(self.spark, f"{self.path}/received")
        delivery_ids = ledger.names()
        if not delivery_ids or not delivery_ids[-1].endswith(f"-{digest}"):
            delivery_ids.append(f"{len(delivery_ids):08d}-{digest}")
            ledger.add(delivery_ids[-1])
        return delivery_ids[-1]

    @property
    def _current(self) -> str:
        return f"{self.path}/current"
