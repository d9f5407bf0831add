"""Discover the named queries and load the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillhouse.plans import (
    hypotheses,
    ingestion,
    lifecycle,
    modelling,
    quality,
    sales,
    steps,
    streams,
    warehousing,
)

_QUERY_MODULES = (
    lifecycle,
    warehousing,
    ingestion,
    hypotheses,
    sales,
    quality,
    modelling,
    streams,
    steps,
)
_SQL_FOLDER = files("tillhouse.plans") / "sql"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL; models, sketches and random sampling cannot."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Load the reference DuckDB SQL used in tests, which reads views named after the input tables.

    A file's first line may be `-- uses: a, b`. Those files are included as the CTEs `a` and `b`.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.+)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f'"{cte_name}" AS (\n{sql})' for cte_name, sql in ctes.items()
    )
    return f'WITH {cte_definitions}\nSELECT * FROM "{name}"'
