"""Independent SQL statements (DuckDB dialect) that state what some jobs return.

Each ``sql/<job>.sql`` file beside a module is one statement over views named like the shop's
tables. They are kept as a second, independent formulation to test the Spark jobs against.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text()
    return out
