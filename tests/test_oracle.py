"""Every report with a DuckDB statement returns the same rows as that statement."""

import pytest
from compare import diff, duckdb_over

from larder import queries
from larder.plans import loads
from larder.reference_sql import ORACLE_SQL

# Reports that write tables or exports; they are compared too, against a fresh warehouse.
LIBRARY = {**{n: getattr(queries, n) for n in dir(queries) if not n.startswith("_")},
           **{n: getattr(loads, n) for n in ("customer_survey_load", "orders_load", "clickstream_load",
                                             "reviews_load", "warehouse_refresh", "staging_exports",
                                             "fact_orders_layout")}}
NAMES = sorted(n for n in ORACLE_SQL if n in LIBRARY)


@pytest.fixture(scope="module")
def duck(small_dir):
    return duckdb_over(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_dir, duck, name):
    got = LIBRARY[name](spark, small_dir).collect()
    want = duck.sql(ORACLE_SQL[name]).fetchall()
    assert diff(got, want) == []
