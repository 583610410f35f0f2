"""Report, view, analysis and job plans over the retail table bundle.

``sql/`` beside a plan module holds, for most plans, a plain SQL statement of the same result over
the raw tables (registered as views under their own names). It documents each result
independently of the DataFrame code and lets the test suite compare the two with an embedded SQL
engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = (Path(__file__).with_name("sql"), Path(__file__).parent.parent / "streaming" / "sql")


def reference_sql(name: str) -> str:
    """The SQL statement of the plan called ``name``."""
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no SQL statement for {name}")


def reference_sql_names() -> list[str]:
    """Names of all plans that have a SQL statement."""
    return sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql"))
