"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from lakemart.plans import queries
from lakemart.plans.oracle import oracle_statements
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows
from tests.conftest import data_dir

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, name, folder):
    sf_dir = data_dir(folder)
    df = getattr(queries, name)(spark, sf_dir)
    columns, expected = duckdb_rows(duckdb_connection(sf_dir), STATEMENTS[name])
    assert list(df.columns) == columns
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)
