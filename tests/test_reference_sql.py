"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from ludex import jobs
from ludex.oracles import ORACLE_SQL
from ludex.tables import RAW_TABLES
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    folder = data_dir("sf0.01")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, duck, name):
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
