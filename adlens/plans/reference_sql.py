"""DuckDB reference SQL for the jobs whose result is exactly specified: one ``<job>.sql`` file
beside the job modules for each such job.

Each file reads the input tables as views named after them (``adlog``, ``app_dict_lines``...)
and states the job's result independently of the Spark code; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
