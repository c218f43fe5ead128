"""Plain SQL statements of what some jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` states a job's result over the input tables, registered
as views under their table names.  The tests run the statement in DuckDB and
compare it with the Spark job; the statements are checks, not the jobs.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    folder = resources.files("jobsmith.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
