"""Reference implementations of the exact (non-approximate) queries in plain DuckDB SQL.

Each definition is stored next to its Spark code, in ``<package>/sql/<query>.sql``. Definitions favor
clarity over performance, and the tests compare the Spark results against them. Shared CTEs are
stored in ``sql/steps``. A file declares its dependencies in a ``-- uses:`` line, where
``step AS name`` aliases a CTE to the name that a downstream CTE reads from.
"""

from __future__ import annotations

import re
import zoneinfo
from importlib import resources
from pathlib import Path

_ROOT = Path(__file__).parent


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _ROOT.glob("*/sql/*.sql"))


def build_query_sql(name: str) -> str:
    """Build a single SQL statement for a query or shared CTE, over views named after the raw tables."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    statement = "WITH RECURSIVE\n" + ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    if "$iso_codes" in statement:
        statement = statement.replace(
            "$iso_codes", ", ".join(f"'{code}'" for code in iso_country_codes())
        )
    return f"{statement}\nSELECT * FROM {name}"


def iso_country_codes() -> list[str]:
    """Return the assigned ISO 3166-1 alpha-2 codes from the time zone database."""
    paths = [Path(folder) / "iso3166.tab" for folder in zoneinfo.TZPATH]
    table = (
        next((path for path in paths if path.exists()), None)
        or resources.files("tzdata") / "zoneinfo/iso3166.tab"
    )
    return re.findall(
        r"^[A-Z]{2}(?=\t)", table.read_text(encoding="utf-8"), re.MULTILINE
    )


def _add_with_dependencies(reference: str, ctes: dict[str, str]) -> None:
    name, _, alias = reference.partition(" AS ")
    (path,) = _ROOT.glob(f"*/sql/**/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _add_with_dependencies(dependency, ctes)
    ctes.setdefault(alias or name, sql)
