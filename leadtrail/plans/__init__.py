"""Predefined queries that run the operators and jobs against a directory of source tables.

Every public function in these modules takes ``(spark, data)``, where ``data`` holds the source
tables as ``NAME.parquet``, and returns a DataFrame. Plans that write tables also take a
``target`` directory, which defaults to a new path in the shared working directory.

Most plans have an equivalent DuckDB SQL query in ``sql/``.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    modules = [
        import_module(f".{info.name}", __name__)
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql(name: str) -> str | None:
    """Load ``sql/<name>.sql``, or return None if it does not exist.

    Each ``$other`` placeholder is expanded to ``sql/other.sql`` as a subquery.
    """
    file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not file.is_file():
        return None
    return re.sub(
        r"\$(\w+)",
        lambda match: f"(\n{load_equivalent_sql(match[1])})",
        file.read_text("utf-8"),
    )
