"""DuckDB SQL that states what a query returns, kept beside the queries as a check.

Each ``sql/<name>.sql`` file is one statement over the input tables
registered as views under their names (``posts``, ``score_requests``,
``label_catalog``, ...).  Tests run the Spark query and the SQL on the same
tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("postsift.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (resources.files("postsift.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
