"""Predefined queries over a directory of Parquet tables.

Each public function in the plan modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that write tables also accept an ``output`` directory, which defaults to a scratch
directory. The tables in ``data_dir`` are never modified.

Where a query can be expressed in SQL, ``sql/<name>.sql`` provides an independent reference
implementation in DuckDB's dialect.
"""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

PLAN_MODULES = (
    "daily",
    "serving",
    "ingestion",
    "upkeep",
    "reports",
    "estimates",
    "learning",
    "streams",
    "steps",
)
_SQL_DIR = resources.files(__name__) / "sql"


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in PLAN_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_expected_sql(name: str) -> str | None:
    """Load a query's reference SQL, if any. The SQL refers to the input tables by name."""
    sql_file = _SQL_DIR / f"{name}.sql"
    return (
        prepend_shared_views(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a SQL query."""
    shared_sql = (_SQL_DIR / "shared_views.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
