"""Each query with reference SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from meterlytics.plans import jobs
from meterlytics.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck

SQL = reference_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, tables):
    from tests.conftest import data_dir

    tables_dir = str(data_dir() / tables)
    job = getattr(jobs, name)
    got = job(spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(SQL[name]).fetchdf()
    assert_same_rows(got, want, rel=1e-9, abs_=1e-7)
