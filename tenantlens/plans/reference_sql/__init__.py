"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` reads the feed tables as views named after them. The
test suite runs it and compares the result with the Spark job's output.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every reference file present."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
