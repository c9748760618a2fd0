"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import diff, duckdb_frame, rows_of
from gridstar.jobs import JOBS
from gridstar.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    src = f"{data_root}/{folder}"
    got = JOBS[name](spark, src).toPandas()
    want = duckdb_frame(ORACLE_SQL[name], src)
    assert list(want.columns) == list(got.columns)
    cols = list(got.columns)
    assert diff(rows_of(got, cols), rows_of(want, cols)) == []
