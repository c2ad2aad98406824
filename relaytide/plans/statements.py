"""DuckDB statements stating what the jobs return, one ``.sql`` file per result in ``plans/sql/``.

Each statement reads the tables of a data folder registered as views under
their names. They are written independently of the Spark plans (the ordered
apply, for one, numbers each key's events with ``row_number()`` and picks
values with ``arg_max``) and serve as an executable statement of each job's
result: the tests run both and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    """The SQL text of ``plans/sql/<name>.sql``; ``{other}`` in it stands for the text of another statement."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: statement(other[1]), text)


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
