"""Reference SQL for the jobs, one ``sql/<job>.sql`` file per job function.

Each statement states in plain SQL (DuckDB dialect, tables as views under their own
names) what a job returns with its default parameters. Tests run the job and the
statement over the same small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
