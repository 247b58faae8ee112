"""Reference SQL (DuckDB dialect) stating what each query returns, for testing the Spark plans.

Each `<query>.sql` file reads the stored tables registered as views under their own names and
returns the rows the query of that name must return.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL of one query; `{other}` in it stands for the SQL of another."""
    text = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda m: load(m[1]).strip().rstrip(";"), text)


def all_queries() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(HERE.glob("*.sql"))}
