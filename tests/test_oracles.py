"""Every query with reference SQL matches DuckDB on the small and odd tables."""

import pytest

from filmstack import jobs
from filmstack.operators.oracles import oracle_queries
from tests.helpers import duck, duck_rows, rows

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, root, name):
    got = getattr(jobs, name)(spark, root)
    con = duck(root)
    expected = con.sql(oracle_queries()[name])
    assert got.columns == expected.columns
    assert rows(got) == duck_rows(con, oracle_queries()[name])
