"""Approximate answers stay inside their stated bounds against exact counts."""

import math

from pyspark.sql import functions as F
from lakegate.operators import sketches
from lakegate.plans import catalog
from lakegate.plans.access import decided


def test_heavy_hitters_are_counted_exactly(spark):
    # Each partition of 3,000 rows holds "rare" once, except the first, which holds it often.
    key = F.when((F.col("id") < 200) | (F.col("id") % 3000 == 0), "rare").otherwise(F.col("id").cast("string"))
    keys = spark.range(0, 12_000, 1, 4).select(key.alias("key"))
    assert [(r.key, r.requests) for r in sketches.heavy_hitters(keys).collect()] == [("rare", 203)]
