"""Ranking model definitions and shared settings."""

from dataclasses import dataclass

from adrank.schemas import ADS_VIEWS, PRODUCT_VIEWS

# Number of ranked products per advertiser, model and day.
LIST_LENGTH = 20
# Lookback window for history requests: yesterday and the seven days before it.
HISTORY_DAYS = 8


@dataclass(frozen=True)
class Model:
    """A ranking model and its identifiers in requests, tables and files."""

    name: str
    log: str
    table: str
    metric: str
    metric_type: str
    metric_header: str


TOP_CTR = Model("topctr", ADS_VIEWS, "top_ctr", "ctr", "double", "CTR")
TOP_VIEWS = Model("topviews", PRODUCT_VIEWS, "top_views", "views", "bigint", "views")
MODELS = (TOP_CTR, TOP_VIEWS)


def get_model_by_name(name: str) -> Model:
    """Look up a model by case-insensitive name; raise ``ValueError`` if it is unknown."""
    for model in MODELS:
        if name.isascii() and name.lower() == model.name:
            return model
    raise ValueError(
        f"unknown model {name!r}; choose from {[model.name for model in MODELS]}"
    )
