"""DuckDB SQL stating what the warehouse queries return, used to test them.

``expected_sql(name)`` gives one self-contained statement over the
operational tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

WAREHOUSE_PREFIX = "warehouse_tables.sql"


def available() -> list[str]:
    files = resources.files(__name__)
    return sorted(
        p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql") and p.name != WAREHOUSE_PREFIX
    )


def expected_sql(name: str) -> str:
    files = resources.files(__name__)
    body = (files / f"{name}.sql").read_text(encoding="utf-8")
    if body.lstrip().startswith("-- standalone"):
        return body
    prefix = (files / WAREHOUSE_PREFIX).read_text(encoding="utf-8")
    return prefix + "\n" + body
