"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the project tables
as views under their own names.  The test suite runs these statements with
DuckDB over the same Parquet tables and compares the rows with the Spark
jobs' results.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
