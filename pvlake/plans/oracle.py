"""Reference SQL (DuckDB dialect) stating what some jobs return, as an independent check.

Each ``<job>.sql`` file beside the job modules reads the tables as views named after them and computes the
job's result directly, without Spark; the tests compare both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every job that has a reference query."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
