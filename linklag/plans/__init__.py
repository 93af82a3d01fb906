"""Jobs over a folder of input tables, one function per result.

Each public job takes ``(spark, root)``: the session and the folder holding
the input tables. Where plain SQL can state what a job returns, the SQL sits
beside the job as ``<job>.sql``, written for DuckDB over the same tables
registered as views under their names; :func:`result_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
