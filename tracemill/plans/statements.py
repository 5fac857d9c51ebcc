"""Plain-SQL statements of what several jobs return, used to test them.

Each ``sql/<job>.sql`` file states one job's result over the source tables
registered as views under their own names; ``{{event_log}}`` stands for the
shared common table expressions of ``sql/event_log_ctes.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
EVENT_LOG_CTES = "event_log_ctes"


def statement_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when the job has none."""
    path = SQL_DIR / f"{name}.sql"
    if name == EVENT_LOG_CTES or not path.exists():
        return None
    text = path.read_text()
    if "{{event_log}}" in text:
        ctes = "\n".join(
            line for line in (SQL_DIR / f"{EVENT_LOG_CTES}.sql").read_text().splitlines()
            if not line.startswith("--")
        )
        text = text.replace("{{event_log}}", ctes)
    return text


def statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != EVENT_LOG_CTES)
