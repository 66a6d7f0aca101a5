"""Reference SQL for checking jobs against an independent formulation.

Each ``.sql`` file beside this module states what one job returns, in plain
SQL (DuckDB dialect) over the landed extract tables registered as views under
their own names. They share the detail-layer definitions in
``detail_layer.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Complete SQL of reference query ``name``, detail layer included."""
    prelude = _strip_comments(_read("detail_layer")).strip()
    body = _strip_comments(_read(name)).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "detail_layer")
