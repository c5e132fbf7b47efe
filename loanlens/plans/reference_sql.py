"""Reference SQL for jobs whose result is fully stated by a query.

Each ``sql/<name>.sql`` file computes the same table as the job of that name,
in plain SQL over the raw tables registered as views under their own names.
The test suite runs them on an embedded SQL engine and compares results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("loanlens.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("loanlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
