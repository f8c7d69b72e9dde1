"""Reference SQL of the queries, for checking the Spark plans.

Each ``<query>.sql`` file beside the job modules states, in DuckDB SQL over
the raw tables (one view per table name), what its query returns with the
default parameters.  They are written independently of the Spark plans, often
by brute force, so that a test comparing the two checks the algorithm.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
