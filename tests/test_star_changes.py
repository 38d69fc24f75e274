"""Changes to a stored star: what readers see, what later deliveries add, and what stays apart."""

import pytest
from helpers import bronze_df, rows_of, ts

from starline.operators.merge import upsert_columns
from starline.plans.dimensions import DIMENSION_BY_NAME
from starline.plans.star import STAR_TABLES, current_versions, load_star, load_star_initial
from starline.plans.star_jobs import add_product_names, upsert_one_dimension
from starline.schema import FACT_TABLE
from starline.sources.warehouse import Warehouse


def sale(branch, name, revenue, day=1, month=4, year=2021, units=1):
    return (branch, "D1", "Kia-M1", revenue, units, f"DT{month:02}{day:03}", day, month, year, name, "Dealer", "Kia")


def test_failed_rebuild_leaves_the_old_star(spark, tmp_root, monkeypatch):
    wh = Warehouse.for_run(spark, tmp_root)
    load_star_initial(wh, bronze_df(spark, [sale("BR1", "One", 10), sale("BR2", "Two", 20)], 1, ts(1)))
    before = current_versions(wh)
    stage = wh.stage

    def fail(df, table, layer="gold"):
        if table == FACT_TABLE:
            assert current_versions(wh) == before
            raise OSError("disk full")
        return stage(df, table, layer)

    monkeypatch.setattr(wh, "stage", fail)
    with pytest.raises(OSError):
        load_star(wh, bronze_df(spark, [sale("BR2", "Two", 5)], 2, ts(2)), incremental=False)
    assert current_versions(wh) == before


def test_dimension_upsert_ignores_conflicting_sales(spark, tmp_root):
    earlier = bronze_df(spark, [sale("BR1", "One", 10)], 1, ts(1))
    newest = bronze_df(spark, [sale("BR1", "Uno", 11), sale("BR1", "Uno", 12), sale("BR3", "Three", 1)], 2, ts(2))
    wh = Warehouse.for_run(spark, tmp_root)
    result = upsert_one_dimension(wh, DIMENSION_BY_NAME["branch"], earlier, newest)
    assert rows_of(result) == [(1, "BR1", "Uno"), (2, "BR3", "Three")]
    assert not wh.exists(FACT_TABLE)


def test_a_new_root_starts_empty(spark, tmp_root):
    load_star_initial(Warehouse(spark, f"{tmp_root}/a", "roots_silver", "roots_gold"), bronze_df(spark, [sale("BR1", "One", 10)], 1, ts(1)))
    other = Warehouse(spark, f"{tmp_root}/b", "roots_silver", "roots_gold")
    assert set(current_versions(other).values()) == {None}
    step = load_star(other, bronze_df(spark, [sale("BR9", "Nine", 1)], 1, ts(1)))
    assert rows_of(spark.read.parquet(step.paths["dim_branch"])) == [(1, "BR9", "Nine")]


def test_named_columns_are_set_and_new_rows_inserted(spark):
    target = spark.createDataFrame([(1, "a", "x", 5), (2, "b", "y", 6)], "key int, id string, label string, n int")
    source = spark.createDataFrame([("a", "X", 9), ("c", "Z", 9), ("b", None, 9)], "id string, name string, n int")
    result = upsert_columns(target, source, ["id"], {"label": "name"})
    assert sorted(map(tuple, result.collect()), key=lambda r: r[1]) == [(1, "a", "X", 5), (2, "b", None, 6), (None, "c", "Z", None)]


def test_product_names_leave_keys_and_other_tables(spark, tmp_root):
    wh = Warehouse.for_run(spark, tmp_root)
    rows = bronze_df(spark, [sale("BR1", "One", 10)], 1, ts(1)).unionByName(
        bronze_df(spark, [sale("BR1", "One", 10)[:-1] + ("KIA ",)], 2, ts(2)))
    load_star_initial(wh, rows)
    before = current_versions(wh)
    once = rows_of(add_product_names(wh, rows))
    assert once == rows_of(add_product_names(wh, rows)) == [(1, "Kia-M1", rows_of(spark.read.parquet(before["dim_model"]))[0][2], "KIA ")]
    assert {t for t, path in current_versions(wh).items() if path != before[t]} == {"dim_model"}


def test_counting_changes_can_be_left_out(spark, tmp_root):
    wh = Warehouse.for_run(spark, tmp_root)
    load_star(wh, bronze_df(spark, [sale("BR1", "One", 5)], 1, ts(1)), count_changes=False)
    step = load_star(wh, bronze_df(spark, [sale("BR1", "One", 7), sale("BR2", "Two", 1)], 2, ts(2)), count_changes=False)
    assert step.changes == {} and set(step.paths) == set(STAR_TABLES)
    assert rows_of(wh.read(FACT_TABLE).select("Revenue")) == [(1,), (7,)]
