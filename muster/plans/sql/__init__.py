"""Reference implementations of the jobs in plain DuckDB SQL. The tests compare each job against its query.

Jobs where earlier records affect how later ones are processed, such as client matching, have no reference query.
"""

from __future__ import annotations

from importlib.resources import files


def load_statement(name: str, package: str = __name__) -> str:
    """Load a job's reference query over the input tables, prefixed with the shared view definitions."""
    views = files(__name__).joinpath("shared_views.sql").read_text("utf-8")
    query = files(package).joinpath(f"{name}.sql").read_text("utf-8")
    return f"{views}\nSELECT * FROM (\n{query})"
