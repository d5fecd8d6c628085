"""Reference SQL (DuckDB) that states what a query returns, used to test the Spark plans.

The files live beside the operators in ``folio/operators/sql``. Reports are written against the raw tables and
the names ``clean_bookings`` and ``analytics_view``, which have tests of their own and are given as tables.
"""

from __future__ import annotations

from importlib import resources

GIVEN = ("clean_bookings", "analytics_view")


def reference_queries(given: bool = True) -> dict[str, str]:
    """Statements by query name; without ``given``, only those that read nothing but raw tables."""
    folder = resources.files("folio.operators").joinpath("sql")
    found = {p.name.removesuffix(".sql"): p.read_text() for p in sorted(folder.iterdir(), key=str) if p.name.endswith(".sql")}
    return {name: sql for name, sql in found.items() if given or not any(table in sql for table in GIVEN)}
