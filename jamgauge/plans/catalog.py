"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "dashboard",
    "history",
    "quality",
    "reports",
    "timelines",
    "spatial",
    "live",
    "learning",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries by name, in definition order."""
    module = importlib.import_module(f"{__package__}.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def expand_sql(sql: str) -> str:
    """Replace each {{name}} placeholder with `load_statement(name)` as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str | None:
    """Return the DuckDB SQL in NAME.sql with placeholders expanded, or None if not found."""
    for area in AREAS:
        sql_file = resources.files(f"{__package__}.{area}") / f"{name}.sql"
        if sql_file.is_file():
            return expand_sql(sql_file.read_text(encoding="utf-8"))
    return None
