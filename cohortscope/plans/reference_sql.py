"""Reference SQL (DuckDB dialect) that states what a job returns with its defaults.

Each ``<job>.sql`` file in this folder is a query over the raw tables
registered as views under their own names.  Tests run it in DuckDB and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
