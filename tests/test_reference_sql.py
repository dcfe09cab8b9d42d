"""Every read query equals its reference SQL run by DuckDB on the same tables."""

import pytest

from siteworks.operators.sql import reference_queries, reference_sql
from siteworks.plans import changes, jobs
from tests.compare import duckdb_rows, rows_of


@pytest.mark.parametrize("name", reference_queries())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    job = getattr(jobs, name, None) or getattr(changes, name)
    got = rows_of(job(spark, folder))
    want = duckdb_rows(folder, reference_sql(name))
    assert got == want
