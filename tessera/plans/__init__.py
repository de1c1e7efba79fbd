"""Domain jobs.  Each module holds DataFrame operators and, where a query's
result can be stated in SQL, a reference ``.sql`` file of the same name
beside it, used by the tests as an independent check."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` kept beside the plans."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
