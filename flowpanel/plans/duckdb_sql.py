"""DuckDB SQL that states what the study's jobs return, used to test them.

``sql/study_tables.sql`` defines the derived tables as one WITH clause over
the raw tables; each job's own file (``sql/<job>.sql``) continues it with
more common table expressions (starting with a comma) or the final SELECT.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "study_tables"


def available() -> list[str]:
    """Names of the jobs that have DuckDB SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def job_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{shared.rstrip()}\n{body}"
