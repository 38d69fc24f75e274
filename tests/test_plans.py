"""Physical plans: pruned scans, pushed filters, broadcast lookups and no Python."""

from starline.plans.reports import units_by_year_branch_query
from starline.plans.star_jobs import load_dim_branch_query
from starline.plans.quality import exact_duplicate_rows_query, member_name_history_query


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_reads_only_its_columns(spark, small_dir, capsys):
    plan = _plan(units_by_year_branch_query(spark, small_dir), capsys)
    assert "ReadSchema: struct<Units_Sold:bigint,Year:int,BranchName:string>" in plan
    assert "EvalPython" not in plan


def test_filters_reach_the_scan(spark, small_dir, capsys):
    plan = _plan(member_name_history_query(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(Branch_ID), IsNotNull(BranchName)]" in plan


def test_dimension_plan_has_no_python(spark, small_dir, capsys):
    plan = _plan(load_dim_branch_query(spark, small_dir), capsys)
    assert "EvalPython" not in plan


def test_duplicates_are_grouped_after_the_shuffle_only(spark, small_dir, capsys):
    exact_duplicate_rows_query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
