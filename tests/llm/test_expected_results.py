from __future__ import annotations

import duckdb
import pytest

from playlake.expected import read_sql_file
from playlake.llm import queries


@pytest.mark.parametrize("name", ["exact_duplicates", "benchmark_overlap"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(read_sql_file("llm", name))
        result = getattr(queries, name)(spark, sample_dir)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
