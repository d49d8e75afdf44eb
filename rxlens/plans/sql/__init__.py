"""Reference SQL for DuckDB stating what each job returns, used to test the Spark plans.

Each ``<job>.sql`` file is the body of one query over the typed tables of
``loaded_tables.sql``, which builds them from the raw extracts registered as views under
their extract names. :func:`reference_sql` joins the two into one runnable statement.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "loaded_tables.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    base = resources.files(__name__)
    prelude = (base / "loaded_tables.sql").read_text()
    body = (base / f"{name}.sql").read_text()
    return prelude + body
