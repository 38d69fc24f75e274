"""Reports on what successive batches changed: names, restated figures and the stored summary."""

import pytest
from helpers import bronze_df, duck, rows_of, sql_rows, ts

from starline.plans import member_versions, monthly_summary, restatements


def sale(branch, name, revenue, day=1, month=4, units=1, date=None):
    return (branch, "D1", "Kia-M1", revenue, units, date or f"DT{month:02}{day:03}", day, month, 2021, name, "Dealer", "Kia")


def history(spark, *batches):
    frames = [bronze_df(spark, rows, 10 - number, ts(number)) for number, rows in enumerate(batches, 1)]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def test_restated_revenue(spark):
    bronze = history(spark, [sale("BR1", "a", 10), sale("BR1", "a", 12), sale("BR1", "a", None), sale("BR2", "a", 5)],
                     [sale("BR1", "a", 12), sale("BR3", "a", 1), sale("BR3", "a", 1)], [sale("BR1", "a", 12)], [sale("BR1", "a", 2), sale("BR3", "a", 1, units=2)])
    assert rows_of(restatements.restatements_by_batch(bronze)) == [
        (6, 0, 5, 5, 0, 38, 8), (7, 0, 3, 0, 0, 36, 36), (8, 2, 3, 2, 2, 22, 36), (9, 4, 0, 0, 27, 0, 0)]


def test_restated_revenue_needs_no_join_of_sales(spark):
    report = restatements.restatements_by_batch(history(spark, [sale("BR1", "a", 10)], [sale("BR1", "a", 12)]))
    # The one join left adds the batches to their totals.
    assert report._jdf.queryExecution().analyzed().toString().count("Join") == 1


@pytest.mark.parametrize("query,sql", [
    (member_versions.load_member_versions_query, member_versions.LOAD_MEMBER_VERSIONS_SQL),
    (restatements.restatements_by_batch_query, restatements.RESTATEMENTS_BY_BATCH_SQL),
    (monthly_summary.refresh_monthly_summary_query, monthly_summary.REFRESH_MONTHLY_SUMMARY_SQL)])
def test_matches_reference_sql(spark, small_dir, query, sql):
    assert rows_of(query(spark, small_dir)) == sql_rows(duck(small_dir), sql)
