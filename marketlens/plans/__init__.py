"""Jobs of each subject area: retail, products, advertising, prices, reviews, intake.

Beside the job modules, ``<query>.sql`` files hold DuckDB reference SQL that
states what some jobs return; the tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, read from the ``.sql`` files of this folder."""
    folder = Path(__file__).parent
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(folder.glob("*.sql"))}
