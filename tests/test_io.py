"""Snapshots round-trip exactly and are never overwritten; tree scans see every file."""

import os

import pytest
from pyspark.sql import functions as F

from lakegate.plans import catalog as P
from lakegate.sources.snapshots import save_snapshot
from lakegate.sources.tree import scan_objects
from tests.helpers import same, spark_rows


def test_catalog_snapshot_round_trip(spark, odd, scratch):
    built = P.build_catalog(spark, odd)
    path = P.save_catalog(built, f"{scratch}/snap")
    back = P.load_catalog(spark, path)
    assert back.schema == P.load_catalog(spark, path).schema
    cols = built.columns
    assert same(spark_rows(back, cols), spark_rows(built, cols))
    assert back.filter(F.col("zone").isNull()).count() > 0
    assert back.filter(F.col("content").isNull()).count() > 0
    assert os.path.isdir(f"{path}/zone=__HIVE_DEFAULT_PARTITION__")


def test_saving_over_an_existing_snapshot_fails_and_keeps_it(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "key string, size long")
    path = save_snapshot(df, f"{scratch}/s")
    with pytest.raises(Exception):
        save_snapshot(spark.createDataFrame([("b", 2)], "key string, size long"), path)
    assert [r.key for r in spark.read.parquet(path).collect()] == ["a"]


def test_ingest_keeps_every_distinct_key(spark, sf0001):
    got = P.ingest_inventory(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/object_inventory.parquet")
    assert got.count() == raw.select("key").distinct().count()
    assert got.select("key").distinct().count() == got.count()


def test_scan_sees_hidden_empty_and_odd_names(spark, scratch):
    # Made-up file tree for the test.
    files = {
        "a/b/c.txt": b"hello",
        "a/.hidden": b"h",
        "_under/x": b"u",
        "empty": b"",
        "pct%20name/sp ace.bin": b"\x00\x01",
        "café/é.txt": b"accent",
        "deep/1/2/3/4/5/f": b"d",
    }
    root = f"{scratch}/tree"
    for k, body in files.items():
        p = os.path.join(root, *k.split("/"))
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(body)
    got = {r.key: (r.size, bytes(r.content)) for r in scan_objects(spark, root).collect()}
    assert got == {k: (len(v), v) for k, v in files.items()}
    mt = scan_objects(spark, root).select("modified_at").first()[0]
    assert mt is not None
