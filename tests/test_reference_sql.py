"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest scale and on the odd copy of the tables, which carries
nulls, NaN, repeated rows and repeated keys.
"""

import pytest

from gridcast.plans import expected_sql, jobs
from tests.support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

QUERIES = sorted(
    n.lower() for n in dir(expected_sql) if n.isupper() and callable(getattr(jobs, n.lower(), None))
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, source, name):
    d, con = source
    df = getattr(jobs, name)(spark, d)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(con, getattr(expected_sql, name.upper()), cols), name)
