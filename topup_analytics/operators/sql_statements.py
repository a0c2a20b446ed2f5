"""Plain-SQL statements of what the batch queries return, for cross-checking.

Each statement runs on DuckDB over the input tables registered as views under
their own names (``topup_log``, ``province_lines``, ``offset_commits``,
``counter_snapshot``).  The shared steps (decoding, validation, facts and the
province dimension) live in ``sql/accepted_messages.sql``; each query adds its
own ``SELECT`` in ``sql/<name>.sql``.  They state the semantics independently
of the Spark plans, so a test can compare the two on any data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

PRELUDE = "accepted_messages"

# Extra CTE fragments a body builds on, in order.
FRAGMENTS: dict[str, list[str]] = {
    "json_decode": ["decoded_fields"],
    "notice_filter": ["decoded_fields"],
    "request_filter": ["decoded_fields"],
    "failure_code_breakdown": ["decoded_fields"],
    "notice_counters_job": ["counter_deltas"],
    "counter_reconciliation": ["counter_deltas"],
    "failure_rate_alerts": ["hourly_notices"],
    "stream_resume": ["stored_positions"],
    "monitor_restart": ["stored_positions"],
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a plain-SQL statement."""
    skip = {PRELUDE, *{f for fs in FRAGMENTS.values() for f in fs}}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in skip)


def sql_statement(name: str) -> str:
    """The full statement for ``name``: shared steps, fragments, then the query's SELECT."""
    parts = [_read(PRELUDE)]
    parts += [_read(f) for f in FRAGMENTS.get(name, [])]
    parts.append(_read(name))
    return "\n".join(parts)
