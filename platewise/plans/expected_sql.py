"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file each in ``sql/``.

The files read the input tables as views named after the tables; they serve as independent
statements of the expected result when checking the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
