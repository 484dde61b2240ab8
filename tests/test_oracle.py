"""Every query with expected-result SQL matches DuckDB on the shared tables."""

from __future__ import annotations

import pytest

from atrium.plans import queries
from atrium.plans.oracle import ORACLE_SQL
from compare import data_dir, diff, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duckdb_rows(folder, ORACLE_SQL[name])
    got = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    assert diff(got, expected) == []
