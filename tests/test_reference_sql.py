"""Each job against its independent DuckDB statement, on the sf0.01 tables."""

import duckdb
import pytest

from servicelens import jobs
from servicelens.reference_sql import REFERENCE_SQL
from servicelens.sources.tables import TABLE_NAMES
from tests.compare import assert_same_rows

# Jobs whose input has to be landed first are checked separately.
NOT_HERE = {"streaming_monthly_effort"}


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - NOT_HERE))
def test_job_matches_reference_sql(name, spark, data_dir, duck):
    got = getattr(jobs, name)(spark, f"{data_dir}/sf0.01").toPandas()
    want = duck.execute(REFERENCE_SQL[name]).fetchdf()
    assert_same_rows(got, want)
