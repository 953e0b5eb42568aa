"""DataFrame operators: cleaning, geocoding, reports and data-quality checks.

Beside the modules lie ``<query>.sql`` files: reference SQL that computes a
query's expected result in DuckDB's dialect over the landed tables,
registered as views under their own names (``places``, ``raw_readings`` and so on).  The
tests run them against the same Parquet files and compare with the Spark
result.  They are deliberately brute force (for example every position
against every place) and are meant for small test tables only.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL that computes query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
