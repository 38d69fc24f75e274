"""Dense keys, upserts and the grain merge on small made-up tables."""

import pytest
from helpers import rows_of
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starline.operators.keys import assign_dense_keys
from starline.operators.merge import ConflictingMatchError, merge_on_grain, upsert_scd1


def test_keys_do_not_depend_on_partitioning(spark):
    names = [f"K{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "bk string")
    one = rows_of(assign_dense_keys(df.coalesce(1), ["bk"], "key"))
    many = rows_of(assign_dense_keys(df.repartition(16), ["bk"], "key"))
    assert one == many
    assert [r[1] for r in sorted(one, key=lambda r: r[0])] == list(range(1, 501))


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text(min_size=0, max_size=6), max_size=40), st.integers(0, 100))
def test_keys_follow_binary_order_after_base(spark, keys, base):
    df = spark.createDataFrame([(k,) for k in keys], "bk string")
    got = {r["bk"]: r["key"] for r in assign_dense_keys(df, ["bk"], "key", base=base).collect()}
    expected = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: base + i + 1 for i, k in enumerate(expected)}


def test_upsert_keeps_keys_and_overwrites_with_null(spark):
    target = spark.createDataFrame([(1, "A", "a"), (7, "B", "b")], "key long, bk string, name string")
    source = spark.createDataFrame([("B", None), ("C", "c"), ("0", "z")], "bk string, name string")
    result = upsert_scd1(target, source, "bk", "key", ["name"])
    assert rows_of(result.table) == [(1, "A", "a"), (7, "B", None), (8, "0", "z"), (9, "C", "c")]
    assert (result.kept, result.updated, result.inserted) == (1, 1, 2)


SCHEMA = "Revenue long, Units_Sold long, RevPerUnit double, k1 long, k2 long"


def test_grain_merge_null_safe_and_duplicates(spark):
    target = spark.createDataFrame(
        [(10, 1, 10.0, 1, None), (20, 2, 10.0, 2, 2), (20, 2, 10.0, 2, 2)], SCHEMA)
    source = spark.createDataFrame(
        [(11, 1, 11.0, 1, None), (30, 3, 10.0, 2, 2), (5, 1, 5.0, 3, 3), (5, 1, 5.0, 3, 3)], SCHEMA)
    result = merge_on_grain(target, source, ["k1", "k2"], ["Revenue", "Units_Sold", "RevPerUnit"])
    assert rows_of(result.table) == sorted([
        (11, 1, 11.0, 1, None), (30, 3, 10.0, 2, 2), (30, 3, 10.0, 2, 2),
        (5, 1, 5.0, 3, 3), (5, 1, 5.0, 3, 3)], key=repr)
    assert (result.kept, result.updated, result.inserted) == (0, 3, 2)


def test_grain_merge_conflict_raises(spark):
    target = spark.createDataFrame([(10, 1, 10.0, 1, 1)], SCHEMA)
    source = spark.createDataFrame([(11, 1, 11.0, 1, 1), (12, 1, 12.0, 1, 1)], SCHEMA)
    with pytest.raises(ConflictingMatchError):
        merge_on_grain(target, source, ["k1", "k2"], ["Revenue", "Units_Sold", "RevPerUnit"])


def test_differing_new_rows_are_all_inserted(spark):
    target = spark.createDataFrame([(10, 1, 10.0, 1, 1)], SCHEMA)
    source = spark.createDataFrame([(11, 1, 11.0, 2, 2), (12, 1, 12.0, 2, 2)], SCHEMA)
    result = merge_on_grain(target, source, ["k1", "k2"], ["Revenue", "Units_Sold", "RevPerUnit"])
    assert result.table.filter(F.col("k1") == 2).count() == 2


def test_upsert_of_few_members_takes_no_pass_of_its_own(spark):
    target = spark.createDataFrame([(3, "A", "a")], "key long, bk string, name string")
    source = spark.createDataFrame([("C", "c"), ("B", "b"), ("A", "z")], "bk string, name string")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = len(jobs(None))
    result = upsert_scd1(target, source, "bk", "key", ["name"], max_source_rows=3)
    assert len(jobs(None)) == before
    assert rows_of(result.table) == [(3, "A", "z"), (4, "B", "b"), (5, "C", "c")]
