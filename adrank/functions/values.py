"""Scalar predicates and conversions. Ids are opaque strings and are never trimmed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from adrank.models import MODELS

_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\z",
}


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.expr(f"{col_name} IS NOT NULL AND {col_name} != ''")


def has_ids() -> Column:
    """Check whether a row has both a non-empty advertiser id and a non-empty product id."""
    return is_non_empty("advertiser_id") & is_non_empty("product_id")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value.cast("double")) < float("inf"), value)


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse a decimal string as a finite ``bigint`` or ``double``, returning null if invalid."""
    return finite_or_null(
        F.when(text.rlike(_NUMBER_PATTERNS[sql_type]), text.try_cast(sql_type))
    )


def resolve_model(spelling: Column) -> Column:
    """Return the canonical model name, ignoring ASCII case, or null for an unknown model."""
    normalized_name = F.translate(spelling, ascii_uppercase, ascii_lowercase)
    return F.when(
        normalized_name.isin([model.name for model in MODELS]), normalized_name
    )


def metric() -> Column:
    """Return a ranking row's metric (``ctr`` or ``views``, depending on the model) as a double."""
    return F.expr("coalesce(ctr, CAST(views AS DOUBLE))")
