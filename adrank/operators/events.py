"""Event log filters for active advertisers and valid dates."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from adrank.functions.dates import (
    get_data_date,
    is_date_in,
    date_literal,
    format_day,
    parse_day,
)
from adrank.functions.values import has_ids, is_non_empty
from adrank.operators.skew import join_summary
from adrank.schemas import ADS_VIEWS, ADVERTISERS, PRODUCT_VIEWS, require_columns

# The ``type`` values that are counted. Only exact matches qualify.
IMPRESSION = "impression"
CLICK = "click"

OK = "ok"
BAD_DATE = "bad_date"


@dataclass(frozen=True)
class EventLogs:
    """The three inputs of a ranking run, validated for required columns."""

    ads_views: DataFrame
    product_views: DataFrame
    advertisers: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.ads_views, ADS_VIEWS)
        require_columns(self.product_views, PRODUCT_VIEWS)
        require_columns(self.advertisers, ADVERTISERS)

    def log(self, table_name: str) -> DataFrame:
        """Return the event log with the given table name."""
        return {ADS_VIEWS: self.ads_views, PRODUCT_VIEWS: self.product_views}[
            table_name
        ]

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "EventLogs":
        """Apply a transformation to both logs."""
        return EventLogs(
            transform(self.ads_views), transform(self.product_views), self.advertisers
        )

    def between(self, start_date: date, end_date: date) -> "EventLogs":
        """Filter both logs to an inclusive date range."""
        return self.map(
            lambda events: filter_raw_date_range(events, start_date, end_date)
        )


def union_logs(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Union rows from both logs, recording each row's source in the ``log`` column."""
    ads = ads_views.select(F.lit(ADS_VIEWS).alias("log"), "*")
    views = product_views.select(F.lit(PRODUCT_VIEWS).alias("log"), "*")
    return ads.unionByName(views, allowMissingColumns=True)


def parse_dates(rows: DataFrame) -> DataFrame:
    """Parse ``date`` to DateType. Strings that are not valid yyyy-MM-dd dates become null."""
    return (
        rows
        if _has_date_type(rows)
        else rows.withColumn("date", parse_day(F.col("date")))
    )


def split_dates(rows: DataFrame) -> DataFrame:
    """Parse dates like :func:`parse_dates`, preserving unparseable strings in ``raw_date``."""
    if "raw_date" in rows.columns:
        return rows
    if _has_date_type(rows):
        return rows.withColumn("raw_date", F.lit(None).cast("string"))
    parsed_date = parse_day(F.col("date"))
    return rows.withColumns(
        {"date": parsed_date, "raw_date": F.when(parsed_date.isNull(), F.col("date"))}
    )


def restore_dates(rows: DataFrame) -> DataFrame:
    """Restore ``date`` to its original string, reversing :func:`split_dates`."""
    date_str = F.coalesce(format_day(F.col("date")), "raw_date")
    return rows.withColumn("date", date_str).drop("raw_date")


def validate_dates(rows: DataFrame) -> DataFrame:
    """Apply :func:`split_dates` and add a ``verdict`` based only on date validity."""
    validation_status = F.when(F.col("date").isNull(), BAD_DATE).otherwise(OK)
    return split_dates(rows).withColumn("verdict", validation_status)


def dated(rows: DataFrame) -> DataFrame:
    """Keep rows with a valid date and cast ``date`` to DateType."""
    if _has_date_type(rows):
        return rows.filter("date IS NOT NULL")
    date_str = F.col("date")
    return rows.filter(parse_day(date_str).isNotNull()).withColumn(
        "date", date_str.try_cast("date")
    )


def parse_grouped_dates(aggregated: DataFrame) -> DataFrame:
    """Apply :func:`dated` to data aggregated by ``date``, parsing per group instead of per row.

    Each date has only one valid string form, so groups stay distinct. The ``explode`` prevents
    Spark from pushing the parsing below the aggregation.
    """
    if not _has_date_type(aggregated):
        aggregated = aggregated.withColumn(
            "date", F.explode(F.array(parse_day(F.col("date"))))
        )
    return dated(aggregated)


def filter_raw_date_range(
    rows: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter to an inclusive date range with a predicate that can be pushed down to the scan.

    Date strings are compared without parsing, so some invalid dates may remain.
    """
    if _has_date_type(rows):
        return rows.filter(
            F.col("date").between(date_literal(start_date), date_literal(end_date))
        )
    return rows.filter(
        F.col("date").between(start_date.isoformat(), end_date.isoformat())
    )


def filter_by_dates(rows: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to the given ``dates`` with a predicate that can be pushed down to the scan."""
    if _has_date_type(rows):
        return rows.filter(is_date_in(dates))
    return rows.filter(F.col("date").isin(sorted(day.isoformat() for day in dates)))


def filter_date_range(rows: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to valid dates in an inclusive range and cast ``date`` to DateType."""
    return dated(filter_raw_date_range(rows, start_date, end_date))


def previous_day(events: DataFrame, run_date: date) -> DataFrame:
    """Filter events to the date processed by a run on ``run_date``."""
    return filter_date_range(events, get_data_date(run_date), get_data_date(run_date))


def is_impression_or_click() -> Column:
    """Return a predicate matching impression and click events."""
    return F.col("type").isin(IMPRESSION, CLICK)


def filter_by_event_type(ads_views: DataFrame, event_type: str) -> DataFrame:
    """Keep ad events whose type exactly matches ``event_type``."""
    return ads_views.filter(F.col("type") == event_type)


def get_active_ids(advertisers: DataFrame) -> DataFrame:
    """Return the non-empty active advertiser ids, without deduplicating them."""
    return advertisers.select("advertiser_id").filter(is_non_empty("advertiser_id"))


def filter_active_advertisers(rows: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Keep rows of active advertisers, using a semi join so duplicate ids cause no fan-out.

    The advertiser list grows with the business, so there is no broadcast hint. Spark broadcasts it
    while it is below the session's threshold, and otherwise splits skewed partitions. Comparing
    lengths adds a second join key so that no downstream operator reuses the join's partitioning,
    which would disable skew handling (see :func:`join_summary`).
    """
    active_ids = get_active_ids(advertisers).withColumnRenamed(
        "advertiser_id", "active_id"
    )
    join_condition = "advertiser_id = active_id AND octet_length(advertiser_id) = octet_length(active_id)"
    return rows.join(active_ids, F.expr(join_condition), "left_semi")


def with_listed_flag(rows: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the advertiser id is on the active list."""
    listed_ids = (
        advertisers.select("advertiser_id").distinct().withColumn("listed", F.lit(True))
    )
    return join_summary(rows, listed_ids, ["advertiser_id"], "left").fillna(
        {"listed": False}
    )


def filter_attributed_events(events: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Keep events that have a product id and belong to an active advertiser."""
    return filter_active_advertisers(events.filter(has_ids()), advertisers)


def prepare_events(
    events: DataFrame, advertisers: DataFrame, run_date: date
) -> DataFrame:
    """Filter an event log to active advertisers and the day before ``run_date``."""
    return filter_active_advertisers(previous_day(events, run_date), advertisers)


def _has_date_type(rows: DataFrame) -> bool:
    return isinstance(rows.schema["date"].dataType, DateType)
