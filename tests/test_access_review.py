"""The kept access counts equal a full count, on every day and after the last one."""

import os

import pytest
from pyspark.sql import functions as F

from lakegate.operators import access_counts as K
from lakegate.plans import access_review, inputs
from lakegate.plans.access_review_sql import KEEP_ACCESS_COUNTS
from tests.helpers import diff, duck, rows, same, spark_rows


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_last_counts_match_sql(spark, request, scratch, tables):
    tables_dir = request.getfixturevalue(tables)
    got = access_review.keep_access_counts(spark, tables_dir, out=f"{scratch}/review")
    a, b = spark_rows(got, got.columns), rows(duck(tables_dir).sql(KEEP_ACCESS_COUNTS).df(), got.columns)
    assert a and same(a, b), diff(a, b)
    days = sorted(os.listdir(f"{scratch}/review/counts"))
    assert len(days) > 2
    # Each day reads its own changes only.
    assert set(days) == {f for f in os.listdir(f"{scratch}/review/changes") if f.startswith("day=")}
    first = spark.read.parquet(f"{scratch}/review/counts/{days[0]}")
    assert first.count() > 0 and not same(spark_rows(first, got.columns), a)


def test_top_folders_decide_like_their_objects(spark, odd):
    keys = ["a", "/a", "a/", "a//b", "{z}/", "{z}/x", "{z}//x", "{z}/me", "{z}/me/", "{z}/me/a/b", "{z}/me//b", "{z}/you/a"]
    policy = inputs.policy(spark, odd)
    made = [(k.replace("{z}", r.zone), 1, 5) for r in policy.collect() for k in keys]
    objects = spark.createDataFrame(made, "key string, objects long, bytes long")
    me = spark.createDataFrame([("me",), ("nobody",)], "identity_id string")
    single, folders = (K.access_totals(o, me, policy) for o in (objects, K.folder_totals(objects)))
    a, b = spark_rows(single, single.columns), spark_rows(folders, single.columns)
    assert same(a, b) and single.agg(F.sum("objects")).first()[0] > 0
