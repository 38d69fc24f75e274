"""Analytic reports over silver: the units report, rankings, shares and rollups.

All are grouped aggregates with partial (map-side) aggregation, so hot keys such
as a branch holding a large share of the rows are pre-summed before the shuffle.
Windows run over already aggregated rows, partitioned by branch or year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.functions import sale_date
from starline.plans.silver import silver_from_bronze
from starline.sources.tables import read_source


def units_by_year_branch(silver: DataFrame) -> DataFrame:
    """Total units per (Year, BranchName), Year ascending with NULL first, then
    Total_Units descending with NULL last.  NULL years and names are groups."""
    return (silver.groupBy("Year", "BranchName").agg(F.sum("Units_Sold").alias("Total_Units"))
            .orderBy(F.asc_nulls_first("Year"), F.desc_nulls_last("Total_Units")))


def units_by_year_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return units_by_year_branch(silver_from_bronze(spark, data_dir))


UNITS_BY_YEAR_BRANCH_SQL = """
SELECT "Year", BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM bronze_car_sales
GROUP BY "Year", BranchName
ORDER BY "Year" ASC NULLS FIRST, Total_Units DESC NULLS LAST
"""


def dealers_per_branch(bronze: DataFrame) -> DataFrame:
    """Distinct dealers, rows and units per non-NULL branch ID."""
    return (bronze.filter(F.col("Branch_ID").isNotNull())
            .groupBy("Branch_ID")
            .agg(F.count_distinct("Dealer_ID").alias("dealers"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("Units_Sold").alias("units")))


def dealers_per_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealers_per_branch(read_source(spark, data_dir, "bronze_car_sales"))


DEALERS_PER_BRANCH_SQL = """
SELECT Branch_ID, count(DISTINCT Dealer_ID) AS dealers, count(*) AS rows,
       CAST(sum(Units_Sold) AS BIGINT) AS units
FROM bronze_car_sales WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
"""


def top_models_by_units(bronze: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` models by units in each year; ties go to the smaller Model_ID."""
    per_model = (bronze.filter(F.col("Year").isNotNull() & F.col("Model_ID").isNotNull())
                 .groupBy("Year", "Model_ID")
                 .agg(F.sum(F.coalesce(F.col("Units_Sold"), F.lit(0))).alias("units")))
    w = Window.partitionBy("Year").orderBy(F.desc("units"), F.asc("Model_ID"))
    return (per_model.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("Year", F.col("rank").cast("int"), "Model_ID", F.col("units").cast("long")))


def top_models_by_units_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_models_by_units(read_source(spark, data_dir, "bronze_car_sales"))


TOP_MODELS_BY_UNITS_SQL = """
WITH m AS (
  SELECT "Year", Model_ID, CAST(sum(coalesce(Units_Sold, 0)) AS BIGINT) AS units
  FROM bronze_car_sales WHERE "Year" IS NOT NULL AND Model_ID IS NOT NULL
  GROUP BY "Year", Model_ID),
r AS (SELECT *, row_number() OVER (PARTITION BY "Year" ORDER BY units DESC, Model_ID) AS rank FROM m)
SELECT "Year", CAST(rank AS INTEGER) AS rank, Model_ID, units FROM r WHERE rank <= 5
"""


def branch_rank_by_year(bronze: DataFrame, top: int = 3) -> DataFrame:
    """Branches with dense rank 1…``top`` by units in each year; ties share a rank."""
    per_branch = (bronze.filter(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
                  .groupBy("Year", "Branch_ID")
                  .agg(F.sum(F.coalesce(F.col("Units_Sold"), F.lit(0))).alias("Total_Units")))
    w = Window.partitionBy("Year").orderBy(F.desc("Total_Units"))
    return (per_branch.withColumn("rank", F.dense_rank().over(w))
            .filter(F.col("rank") <= top)
            .select("Year", "Branch_ID", F.col("Total_Units").cast("long"),
                    F.col("rank").cast("int")))


def branch_rank_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_rank_by_year(read_source(spark, data_dir, "bronze_car_sales"))


BRANCH_RANK_BY_YEAR_SQL = """
WITH b AS (
  SELECT "Year", Branch_ID, CAST(sum(coalesce(Units_Sold, 0)) AS BIGINT) AS Total_Units
  FROM bronze_car_sales WHERE Branch_ID IS NOT NULL AND "Year" IS NOT NULL
  GROUP BY "Year", Branch_ID),
r AS (SELECT *, dense_rank() OVER (PARTITION BY "Year" ORDER BY Total_Units DESC) AS rank FROM b)
SELECT "Year", Branch_ID, Total_Units, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
"""


def branch_yoy_growth(bronze: DataFrame) -> DataFrame:
    """Yearly revenue per branch beside the previous calendar year's, with growth.

    The previous year is found with a range frame of exactly one year, so a gap
    in a branch's years gives NULL rather than an older year's revenue.
    """
    yearly = (bronze.filter(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
              .groupBy("Branch_ID", "Year").agg(F.sum("Revenue").alias("revenue")))
    w = Window.partitionBy("Branch_ID").orderBy("Year").rangeBetween(-1, -1)
    with_prev = yearly.withColumn("prev_revenue", F.max("revenue").over(w))
    return with_prev.select(
        "Branch_ID", "Year", F.col("revenue").cast("long"), F.col("prev_revenue").cast("long"),
        F.when(F.col("prev_revenue") != 0,
               F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0)
        .alias("growth"))


def branch_yoy_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_yoy_growth(read_source(spark, data_dir, "bronze_car_sales"))


BRANCH_YOY_GROWTH_SQL = """
WITH y AS (
  SELECT Branch_ID, "Year", CAST(sum(Revenue) AS BIGINT) AS revenue
  FROM bronze_car_sales WHERE Branch_ID IS NOT NULL AND "Year" IS NOT NULL
  GROUP BY Branch_ID, "Year")
SELECT a.Branch_ID, a."Year", a.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y p ON a.Branch_ID = p.Branch_ID AND p."Year" = a."Year" - 1
"""


def branch_running_units(bronze: DataFrame) -> DataFrame:
    """Daily units per branch with the running total since the branch's first day."""
    daily = (bronze.filter(F.col("Branch_ID").isNotNull())
             .withColumn("sale_date", sale_date("Year", "Month", "Day"))
             .filter(F.col("sale_date").isNotNull())
             .groupBy("Branch_ID", "sale_date")
             .agg(F.sum(F.coalesce(F.col("Units_Sold"), F.lit(0))).alias("units")))
    w = (Window.partitionBy("Branch_ID").orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("Branch_ID", "sale_date", F.col("units").cast("long"),
                        F.sum("units").over(w).cast("long").alias("running_units"))


def branch_running_units_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_running_units(read_source(spark, data_dir, "bronze_car_sales"))


SALE_DATE_SQL = ("try_strptime(printf('%04d-%02d-%02d', \"Year\", \"Month\", \"Day\"), '%Y-%m-%d')"
                 "::DATE")

BRANCH_RUNNING_UNITS_SQL = f"""
WITH d AS (
  SELECT Branch_ID, {SALE_DATE_SQL} AS sale_date, Units_Sold
  FROM bronze_car_sales WHERE Branch_ID IS NOT NULL),
g AS (SELECT Branch_ID, sale_date, CAST(sum(coalesce(Units_Sold, 0)) AS BIGINT) AS units
      FROM d WHERE sale_date IS NOT NULL GROUP BY Branch_ID, sale_date)
SELECT Branch_ID, sale_date, units,
       CAST(sum(units) OVER (PARTITION BY Branch_ID ORDER BY sale_date) AS BIGINT) AS running_units
FROM g
"""


def revenue_rollup_year_month(bronze: DataFrame) -> DataFrame:
    """Revenue, units and rows per (Year, Month), per Year and overall.

    ``level`` tells totals apart from NULL data values: 0 for (Year, Month)
    groups, 1 for yearly subtotals, 2 for the grand total.
    """
    rolled = bronze.rollup("Year", "Month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("Revenue").alias("revenue"),
        F.sum("Units_Sold").alias("units"),
        F.count(F.lit(1)).alias("sales_rows"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)).cast("int")
    return rolled.select(level.alias("level"), "Year", "Month", F.col("revenue").cast("long"),
                         F.col("units").cast("long"), "sales_rows")


def revenue_rollup_year_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_rollup_year_month(read_source(spark, data_dir, "bronze_car_sales"))


REVENUE_ROLLUP_YEAR_MONTH_SQL = """
SELECT CAST(CASE grouping("Year", "Month") WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       "Year", "Month", CAST(sum(Revenue) AS BIGINT) AS revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS units, count(*) AS sales_rows
FROM bronze_car_sales GROUP BY ROLLUP ("Year", "Month")
"""


def category_revenue_share(silver: DataFrame) -> DataFrame:
    """Revenue per (Year, model_category) and its share of the year's revenue."""
    per_cat = silver.groupBy("Year", "model_category").agg(F.sum("Revenue").alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("Year"))
    return per_cat.select(
        "Year", "model_category", F.col("revenue").cast("long"),
        F.when(year_total != 0, F.col("revenue").cast("double") / year_total.cast("double"))
        .alias("share"))


def category_revenue_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue_share(silver_from_bronze(spark, data_dir))


MODEL_CATEGORY_SQL = ("CASE WHEN Model_ID IS NULL THEN NULL WHEN strpos(Model_ID, '-') = 0 THEN Model_ID "
                      "ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END")
REV_PER_UNIT_SQL = ("CASE WHEN Units_Sold = 0 THEN NULL "
                    "ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END")

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH s AS (SELECT "Year", {MODEL_CATEGORY_SQL} AS model_category, Revenue FROM bronze_car_sales),
c AS (SELECT "Year", model_category, sum(Revenue) AS revenue FROM s GROUP BY ALL),
y AS (SELECT "Year", sum(Revenue) AS yr FROM s GROUP BY ALL)
SELECT c."Year", c.model_category, CAST(c.revenue AS BIGINT) AS revenue,
       CASE WHEN y.yr <> 0 THEN CAST(c.revenue AS DOUBLE) / CAST(y.yr AS DOUBLE) END AS share
FROM c LEFT JOIN y ON c."Year" IS NOT DISTINCT FROM y."Year"
"""


def rev_per_unit_by_category(silver: DataFrame) -> DataFrame:
    """Rows, priced rows and min/mean/max revenue per unit for each model category."""
    return silver.groupBy("model_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("RevPerUnit").alias("priced_rows"),
        F.min("RevPerUnit").alias("min_rpu"),
        F.avg("RevPerUnit").alias("avg_rpu"),
        F.max("RevPerUnit").alias("max_rpu"))


def rev_per_unit_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev_per_unit_by_category(silver_from_bronze(spark, data_dir))


REV_PER_UNIT_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT {MODEL_CATEGORY_SQL} AS model_category, {REV_PER_UNIT_SQL} AS RevPerUnit
           FROM bronze_car_sales)
SELECT model_category, count(*) AS rows, count(RevPerUnit) AS priced_rows,
       min(RevPerUnit) AS min_rpu, avg(RevPerUnit) AS avg_rpu, max(RevPerUnit) AS max_rpu
FROM s GROUP BY model_category
"""


HOURLY_INGEST_VOLUME_SQL = """
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS sales_rows,
       CAST(sum(Revenue) AS BIGINT) AS revenue
FROM bronze_car_sales GROUP BY 1
"""


def dealer_cohort_retention(bronze: DataFrame) -> DataFrame:
    """Dealers by the quarter of their first sale, and the share of them that sells in each later quarter.

    Rows without a dealer or a real sale date don't count.  Quarters in which no dealer of a
    cohort sells have no row.
    """
    quarter = F.trunc(sale_date("Year", "Month", "Day"), "quarter").alias("quarter")
    selling = bronze.select("Dealer_ID", quarter).filter("Dealer_ID IS NOT NULL AND quarter IS NOT NULL").distinct()
    first = F.min("quarter").over(Window.partitionBy("Dealer_ID"))
    since = (F.months_between("quarter", "cohort") / 3).cast("int")
    active = (selling.withColumn("cohort", first).groupBy("cohort", since.alias("quarters_since"))
              .agg(F.count(F.lit(1)).alias("active_dealers")))
    # In its first quarter every dealer of a cohort sells.
    dealers = F.max(F.when(F.col("quarters_since") == 0, F.col("active_dealers"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("dealers", dealers)
            .select("cohort", "quarters_since", "dealers", "active_dealers",
                    (F.col("active_dealers") / F.col("dealers")).alias("retention")))


def dealer_cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealer_cohort_retention(read_source(spark, data_dir, "bronze_car_sales"))


DEALER_COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT Dealer_ID, date_trunc('quarter', {SALE_DATE_SQL})::DATE AS q FROM bronze_car_sales
           WHERE Dealer_ID IS NOT NULL AND {SALE_DATE_SQL} IS NOT NULL),
c AS (SELECT Dealer_ID, min(q) AS cohort FROM s GROUP BY Dealer_ID),
n AS (SELECT cohort, count(*) AS dealers FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('quarter', cohort, q) AS INTEGER) AS quarters_since, any_value(dealers) AS dealers,
       count(DISTINCT Dealer_ID) AS active_dealers, count(DISTINCT Dealer_ID) / any_value(dealers) AS retention
FROM s JOIN c USING (Dealer_ID) JOIN n USING (cohort) GROUP BY cohort, q
"""
