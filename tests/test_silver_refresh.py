"""Waiting files reach bronze, silver and the quarantine once, whatever happens in between."""

import pytest
from helpers import bronze_df, duck, rows_of, sql_rows, ts

from starline.plans import silver_refresh
from starline.plans.silver import build_silver
from starline.plans.silver_refresh import LandingZone, refresh_silver
from starline.schema import SILVER_TABLE
from starline.sources.warehouse import Warehouse

LINE = "BR1,D1,Kia-M1,{},2,DT001,1,4,2021,One,Dealer,Kia"


def landing(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def registered(spark, *rows):
    return spark.createDataFrame(rows, "batch_id long, source_file string, landed_at timestamp_ntz, declared_rows long, status string")


@pytest.fixture()
def wh(spark, tmp_root):
    wh = Warehouse.for_run(spark, tmp_root)
    wh.replace(build_silver(bronze_df(spark, [("BR1", "D1", "Kia-M1", 5, 1, "DT001", 1, 4, 2021, "One", "Dealer", "Kia")], 1, ts(1))), SILVER_TABLE, "silver")
    return wh


def revenue(df):
    return sorted(r[0] for r in df.select("Revenue").collect())


def test_each_file_lands_once(spark, wh):
    lines = landing(spark, {"a": [LINE.format(10), LINE.format(10), LINE.format("N/A")], "b": [LINE.format(20)], "c": [LINE.format(30)]})
    manifest = registered(spark, (2, "a", ts(2), 3, "landed"), (2, "a", ts(2), 3, "landed"), (3, "c", ts(3), 1, "rejected"), (4, "gone", ts(3), 1, "landed"))
    refresh_silver(wh, lines, manifest)
    assert revenue(wh.read(SILVER_TABLE, "silver")) == [5, 10, 10]
    path = refresh_silver(wh, lines, manifest)
    assert revenue(spark.read.parquet(path)) == [5, 10, 10]
    later = manifest.union(registered(spark, (5, "b", ts(4), 1, "landed")))
    refresh_silver(wh, lines, later)
    assert revenue(wh.read(SILVER_TABLE, "silver")) == [5, 10, 10, 20]
    zone = LandingZone(wh)
    assert sorted(zone.rows().select("batch_id", "ingested_at", "Revenue").collect()) == [(2, ts(2), 10), (2, ts(2), 10), (5, ts(4), 20)]
    assert [r["reason"] for r in spark.read.parquet(f"{zone.quarantine}/*").collect()] == ["bad_number"]


def test_a_stopped_landing_leaves_no_rows(spark, wh, monkeypatch):
    lines, manifest = landing(spark, {"a": [LINE.format(10)]}), registered(spark, (2, "a", ts(2), 1, "landed"))
    with monkeypatch.context() as m:
        m.setattr(silver_refresh, "bad_lines", lambda parsed: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_silver(wh, lines, manifest)
    assert revenue(wh.read(SILVER_TABLE, "silver")) == [5] and revenue(LandingZone(wh).rows()) == []
    # A landing that was recorded but not yet published is completed by the next run.
    LandingZone(wh).land(lines, manifest)
    refresh_silver(wh, lines, manifest)
    assert revenue(wh.read(SILVER_TABLE, "silver")) == [5, 10]


def test_matches_reference_sql(spark, small_dir):
    got = rows_of(silver_refresh.land_and_refresh_silver_query(spark, small_dir))
    assert got == sql_rows(duck(small_dir), silver_refresh.LAND_AND_REFRESH_SILVER_SQL)
