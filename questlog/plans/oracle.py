"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs as .sql files.

Each file is named for the query it states and reads the landed tables as
views under their own names. The SQL is an independent statement of the
result for testing; the jobs themselves never run it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every .sql file in ``questlog/plans/sql``."""
    folder = resources.files("questlog.plans") / "sql"
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
