"""Jobs: each takes a SparkSession and the location of the data share, resolves its
tables through the declared data alias and returns (and where stated, writes) its
result.

Beside the job modules, ``<query>.sql`` files state in DuckDB SQL what a job
returns, over views named like the tables; the tests run them as an independent
reference.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
