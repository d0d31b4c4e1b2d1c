"""Ingest jobs fail loudly on bad input instead of publishing it."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakegate.plans import catalog
from lakegate.sources.tables import SchemaMismatch


def _copy_tables(src, dest, names):
    os.makedirs(dest, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dest, f"{n}.parquet"))


def test_inventory_with_a_changed_column_type_fails(spark, sf0001, scratch):
    _copy_tables(sf0001, scratch, ["access_rules"])
    t = pq.read_table(os.path.join(sf0001, "object_inventory.parquet"))
    t = t.set_column(t.schema.get_field_index("size"), "size", t.column("size").cast(pa.int32()))
    pq.write_table(t, os.path.join(scratch, "object_inventory.parquet"))
    with pytest.raises(SchemaMismatch):
        catalog.ingest_inventory(spark, scratch)


def test_invalid_rules_fail_the_policy_job(spark, sf0001, scratch):
    from lakegate.operators.policy import PolicyError
    from lakegate.plans import access

    t = pq.read_table(os.path.join(sf0001, "access_rules.parquet"))
    patterns = t.column("path_pattern").to_pylist()
    patterns[0] = "media-readwritedelete/**"
    t = t.set_column(1, t.schema.field("path_pattern"), pa.array(patterns, pa.string()))
    pq.write_table(t, os.path.join(scratch, "access_rules.parquet"))
    with pytest.raises(PolicyError):
        access.compile_policy(spark, scratch)


def test_changed_rules_are_compiled_again(spark, sf0001, scratch):
    from lakegate.operators.policy import PolicyError
    from lakegate.plans import inputs

    path = os.path.join(scratch, "access_rules.parquet")
    t = pq.read_table(os.path.join(sf0001, "access_rules.parquet"))
    pq.write_table(t, path)
    assert inputs.policy(spark, scratch).count() == 5
    patterns = t.column("path_pattern").to_pylist()
    patterns[0] = "media-readwritedelete/**/*"
    pq.write_table(t.set_column(1, t.schema.field("path_pattern"), pa.array(patterns, pa.string())), path)
    os.utime(path, ns=(os.stat(path).st_mtime_ns + 10**9,) * 2)
    with pytest.raises(PolicyError):
        inputs.policy(spark, scratch)
