"""Input table schemas and the grouping keys used throughout the library."""

from pyspark.sql import DataFrame

ADS_VIEWS = "ads_views"
PRODUCT_VIEWS = "product_views"
ADVERTISERS = "advertisers"
LOGS = (ADS_VIEWS, PRODUCT_VIEWS)

# Required columns for each input table. Extra columns are passed through.
REQUIRED_COLUMNS = {
    ADVERTISERS: ("advertiser_id",),
    ADS_VIEWS: ("advertiser_id", "product_id", "type", "date"),
    PRODUCT_VIEWS: ("advertiser_id", "product_id", "date"),
    "published_ctr": ("advertiser_id", "product_id", "ctr", "date"),
    "published_views": ("advertiser_id", "product_id", "views", "date"),
    "api_requests": (
        "request_id",
        "requested_at",
        "endpoint",
        "advertiser_id",
        "model",
    ),
    "source_files": ("file_name", "feed", "body"),
    "ranking_files": ("file_name", "body"),
}

# Schemas of the files read by the streaming jobs.
_COMMON_LOG_FIELDS = "date string, logged_at timestamp_ntz, referrer string"
LOG_SCHEMAS = {
    ADS_VIEWS: f"advertiser_id string, product_id string, type string, {_COMMON_LOG_FIELDS}",
    PRODUCT_VIEWS: f"advertiser_id string, product_id string, {_COMMON_LOG_FIELDS}",
}

# Composite product key. Product IDs are not unique across advertisers.
PRODUCT_KEYS = ["advertiser_id", "product_id"]
# Rankings are computed per date and advertiser.
LIST_KEYS = ["date", "advertiser_id"]
# Grain of the event counts: one row per date, advertiser and product.
DAILY_PRODUCT_KEYS = ["date", "advertiser_id", "product_id"]
MODEL_LIST_KEYS = ["model", *LIST_KEYS]
MODEL_DAILY_PRODUCT_KEYS = ["model", *DAILY_PRODUCT_KEYS]
# Combined schema for both ranking models. In each row, the other model's metric is null.
RANKING_COLUMNS = [*MODEL_DAILY_PRODUCT_KEYS, "ctr", "views"]


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise if it is missing a required column of ``table``."""
    missing_columns = [
        name for name in REQUIRED_COLUMNS[table] if name not in df.columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{table} lacks {missing_columns}; it has {df.columns}"
        )
    return df
