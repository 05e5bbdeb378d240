"""Registry of queries by name, with their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    audit,
    bronze,
    deliveries,
    entities,
    flows,
    gold,
    incremental,
    landing,
    models,
    quality,
    risk,
    silver,
    spend,
    streams,
)

_JOB_MODULES = (
    landing,
    bronze,
    silver,
    gold,
    quality,
    flows,
    deliveries,
    incremental,
    streams,
)
_MODULES = (*_JOB_MODULES, spend, audit, risk, entities, models)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate results and ML models have no SQL equivalent."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def render_sql(name: str) -> str:
    """Render one DuckDB statement over the input tables, expanding ``{{other}}`` includes as subqueries."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{render_sql(match[1])})", template)
