"""DuckDB SQL reference implementations of the exact corpus queries, used by the tests."""

from __future__ import annotations

from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).with_name("definitions")


def list_corpus_queries() -> list[str]:
    """Return the names of the corpus queries that have a SQL definition."""
    return sorted(path.stem for path in _DEFINITIONS_DIR.glob("*.sql"))


def build_corpus_sql(name: str) -> str:
    """Return the named query as a single SQL statement over views named after the corpus tables."""
    return (_DEFINITIONS_DIR / f"{name}.sql").read_text(encoding="utf-8")
