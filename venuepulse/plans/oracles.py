"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is written for DuckDB over the tables
registered as views under their own names. ``{live_checkins}`` stands for the
text of ``sql/shared/live_checkins.sql``, which parses the message feed. Tests run it and compare its
rows with the Spark query of the same name.
"""

from __future__ import annotations

from importlib import resources


def with_live_checkins(sql: str) -> str:
    """The SQL text with ``{live_checkins}`` filled in."""
    shared = resources.files("venuepulse.plans") / "sql" / "shared" / "live_checkins.sql"
    return sql.replace("{live_checkins}", shared.read_text().rstrip("\n"))


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files("venuepulse.plans") / "sql"
    return {
        entry.name.removesuffix(".sql"): with_live_checkins(entry.read_text())
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
