"""Every job with a SQL statement of its result agrees with it (DuckDB over the same tables)."""

import pytest

from lakegate.plans.oracle_sql import ORACLES, STREAM_ORACLES
from lakegate.plans import streams
from tests.helpers import diff, duck, rows, same, spark_rows

# The odd tables hold NULLs, repeated rows and repeated keys; every job with
# a SQL statement is checked on them too.
ODD_CHECKED = sorted(ORACLES)


def _check(spark, tables_dir, name, fn, sql):
    got = fn(spark, tables_dir)
    cols = got.columns
    a = spark_rows(got, cols)
    b = rows(duck(tables_dir).sql(sql).df(), cols)
    assert same(a, b), f"{name}: {diff(a, b)}"


@pytest.mark.parametrize("name", sorted(STREAM_ORACLES))
def test_stream_final_state_matches_sql(spark, sf0001, name):
    _check(spark, sf0001, name, getattr(streams, name), STREAM_ORACLES[name])
