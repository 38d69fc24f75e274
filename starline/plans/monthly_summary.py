"""A stored summary of revenue by month and branch, kept current batch by batch.

A merge leaves most parts of the fact table alone.  The summary is brought up to date by
taking out what the changed parts held before the batch and adding what they hold after it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.plans.backfill import backfill_star
from starline.plans.batches import split_newest
from starline.plans.dimensions import BRANCH, DATE
from starline.plans.star import load_star
from starline.plans.star_sql import LANDING_SEQ, star_ctes
from starline.schema import FACT_TABLE
from starline.session import run_root
from starline.sources.parts import buckets_of, parts_of, select_parts, span_of
from starline.sources.tables import read_source
from starline.sources.warehouse import Warehouse

TABLE = "monthly_summary"
GROUP = ["Year", "Month", "Branch_ID"]
# A sum is NULL if it has no values, so their number is kept beside it.
SUMS = ["revenue", "revenue_values", "units", "units_values", "sales_rows"]


def summarise(facts: DataFrame, branches: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, units and number of facts per year and month of the date member and branch."""
    by_key = facts.groupBy(BRANCH.key, DATE.key).agg(
        F.sum("Revenue").alias("revenue"), F.count("Revenue").alias("revenue_values"), F.sum("Units_Sold").alias("units"),
        F.count("Units_Sold").alias("units_values"), F.count(F.lit(1)).alias("sales_rows"))
    named = (by_key.join(broadcast_if_bounded(dates.select(DATE.key, "full_date")), DATE.key, "left")
             .join(broadcast_if_bounded(branches.select(BRANCH.key, "Branch_ID")), BRANCH.key, "left"))
    return named.groupBy(F.year("full_date").alias("Year"), F.month("full_date").alias("Month"), "Branch_ID").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])


def store_summary(wh: Warehouse) -> None:
    """Write the summary of the whole star."""
    wh.replace(summarise(wh.read(FACT_TABLE), wh.read(BRANCH.table), wh.read(DATE.table)), TABLE)


def _changed_parts(before: str, after: str, dates_before: DataFrame, dates_after: DataFrame) -> set[int]:
    """Parts whose files differ between two versions of the fact table or that hold facts of a date that moved."""
    old, new, buckets = parts_of(before), parts_of(after), buckets_of(after)
    moved = (dates_after.select(DATE.key, "full_date").join(dates_before.select(DATE.key, F.col("full_date").alias("_old")), DATE.key)
             .filter(~F.col("full_date").eqNullSafe(F.col("_old"))))
    spans = {r[0] for r in moved.select(span_of(F.col(DATE.key)).cast("long")).distinct().collect()}
    return {p for p in old.keys() | new.keys() if old.get(p) != new.get(p) or p // buckets in spans}


def refresh_summary(wh: Warehouse, batch_rows: DataFrame) -> DataFrame:
    """Load one more batch into the star, bring the stored summary up to date and return what changed.

    One row per month and branch whose figures differ, with those before and after; a side
    without facts has NULL sums and 0 ``sales_rows``.  Groups that have lost all their facts
    leave the stored summary.
    """
    versions = {t: wh.location(t) for t in (FACT_TABLE, DATE.table)}
    dates = wh.spark.read.parquet(versions[DATE.table])
    step = load_star(wh, batch_rows)
    changed = _changed_parts(versions[FACT_TABLE], step.paths[FACT_TABLE], dates, wh.read(DATE.table))

    sides = []
    for version, dates, sign in ((versions[FACT_TABLE], dates, -1), (step.paths[FACT_TABLE], wh.read(DATE.table), 1)):
        part = select_parts(version, changed)
        if part is not None:
            side = summarise(wh.spark.read.parquet(part), wh.read(BRANCH.table), dates)
            sides.append(side.select(*GROUP, *[(sign * F.col(c)).alias(c) for c in SUMS]))
    stored = wh.read(TABLE).select(*GROUP, *SUMS)
    if not sides:
        return _report(stored, stored.limit(0))
    change = reduce(DataFrame.unionByName, sides).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
    change = change.filter(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in SUMS])).checkpoint()
    total = stored.unionByName(change).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS]).filter("sales_rows > 0")
    wh.replace(total, TABLE)
    return _report(stored, change)


def _report(stored: DataFrame, change: DataFrame) -> DataFrame:
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP])
    old = stored.select(*[F.col(c).alias(f"_{c}") for c in GROUP], *[F.col(c).alias(f"_{c}") for c in SUMS])
    both = change.join(old, same, "left")
    figures = []
    for c in ("revenue", "units"):
        before, values = F.col(f"_{c}"), F.coalesce(f"_{c}_values", F.lit(0))
        after, after_values = F.coalesce(before, F.lit(0)) + F.col(c), values + F.col(f"{c}_values")
        figures += [F.when(values > 0, before).alias(f"{c}_before"), F.when(after_values > 0, after).alias(f"{c}_after")]
    before = F.coalesce("_sales_rows", F.lit(0))
    figures += [before.alias("sales_rows_before"), (before + F.col("sales_rows")).alias("sales_rows_after")]
    differs = reduce(lambda a, b: a | b, [~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("revenue", "units", "sales_rows")])
    return both.select(*GROUP, *figures).filter(differs)


def refresh_monthly_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published monthly figures per branch that the newest batch changed."""
    earlier, newest, _ = split_newest(read_source(spark, data_dir, "bronze_car_sales"))
    wh = Warehouse.for_run(spark, run_root(spark, "summary"))
    backfill_star(wh, earlier)
    store_summary(wh)
    return refresh_summary(wh, newest)


def _summary_sql(rows: str) -> str:
    return star_ctes(rows) + """
SELECT CAST(year(t.full_date) AS INTEGER) AS "Year", CAST(month(t.full_date) AS INTEGER) AS "Month", b.Branch_ID,
       CAST(sum(f.Revenue) AS BIGINT) AS revenue, CAST(sum(f.Units_Sold) AS BIGINT) AS units, count(*) AS sales_rows
FROM factsales f LEFT JOIN dim_branch b USING (dim_branch_key) LEFT JOIN dim_date t USING (dim_date_key) GROUP BY 1, 2, 3"""


_EARLIER = f"SELECT * FROM ({LANDING_SEQ}) WHERE seq < (SELECT count(DISTINCT batch_id) FROM bronze_car_sales)"
REFRESH_MONTHLY_SUMMARY_SQL = f"""
WITH x AS ({_summary_sql(_EARLIER)}), y AS ({_summary_sql(LANDING_SEQ)}),
g AS (SELECT "Year", "Month", Branch_ID FROM x UNION SELECT "Year", "Month", Branch_ID FROM y)
SELECT g.*, x.revenue AS revenue_before, y.revenue AS revenue_after, x.units AS units_before, y.units AS units_after,
       coalesce(x.sales_rows, 0) AS sales_rows_before, coalesce(y.sales_rows, 0) AS sales_rows_after
FROM g LEFT JOIN x ON (g."Year", g."Month", g.Branch_ID) IS NOT DISTINCT FROM (x."Year", x."Month", x.Branch_ID)
LEFT JOIN y ON (g."Year", g."Month", g.Branch_ID) IS NOT DISTINCT FROM (y."Year", y."Month", y.Branch_ID)
WHERE x.revenue IS DISTINCT FROM y.revenue OR x.units IS DISTINCT FROM y.units OR x.sales_rows IS DISTINCT FROM y.sales_rows
"""
