"""Reference queries in DuckDB SQL, used to validate Spark's results.

Each is stored in the ``sql`` folder next to its Spark query. They favour obvious correctness over
performance, and share the CTEs in ``plans/sql/shared_relations.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def build_standalone_sql(query: str) -> str:
    """Prepend the shared CTEs to ``query`` so that it depends only on the raw input views."""
    return f"{read_sql_file('plans', 'shared_relations')}SELECT * FROM (\n{query}\n)"


def load_expected_sql(package: str, name: str) -> str:
    """Load a reference query with ``read_sql_file`` and prepend the shared CTEs."""
    return build_standalone_sql(read_sql_file(package, name))


def read_sql_file(package: str, name: str) -> str:
    """Return the contents of ``playlake/<package>/sql/<name>.sql``."""
    return (
        files(f"playlake.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
