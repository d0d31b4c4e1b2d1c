"""Caller lookups stay exact and spread out when identities are too many to broadcast."""

import pytest
from pyspark.sql import functions as F

from lakegate.operators.joins import lookup
from lakegate.plans import access as PA
from lakegate.plans import catalog
from lakegate.plans.oracle_sql import ORACLES
from tests.helpers import duck, rows, same, spark_rows


@pytest.fixture()
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_flagship_is_exact_with_a_shuffle_join(spark, sf001, no_broadcast):
    got = PA.access_summary(spark, sf001)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("access_requests.parquet") == 1
    cols = got.columns
    assert same(spark_rows(got, cols), rows(duck(sf001).sql(ORACLES["access_summary"]).df(), cols))


def test_rows_without_a_caller_are_spread(spark, no_broadcast):
    calls = spark.range(10_000).select("id", F.when(F.col("id") % 10 < 3, F.concat(F.lit("u"), F.col("id") % 7)).alias("who"))
    known = spark.createDataFrame([(f"u{i}", i) for i in range(5)], "who string, n long")
    out = lookup(calls, known, "who")
    assert sorted(out.columns) == ["id", "n", "who"]
    found = {r.id: r.n for r in out.collect()}
    assert found == {i: i % 7 if i % 10 < 3 and i % 7 < 5 else None for i in range(10_000)}
    held = out.withColumn("at", F.spark_partition_id()).groupBy("at").agg(F.count_if(F.col("who").isNull()).alias("n"))
    assert max(r.n for r in held.collect()) < 3_500


def test_reads_are_exact_with_a_shuffle_join(spark, sf001, no_broadcast):
    got = catalog.read_objects(spark, sf001)
    cols = got.columns
    assert same(spark_rows(got, cols), rows(duck(sf001).sql(ORACLES["read_objects"]).df(), cols))
