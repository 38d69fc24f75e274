"""Data-quality checks on the sales feed: repeats, conflicts, gaps and odd values.

Each check is one grouped aggregate (pre-aggregated on the map side) over the
bronze rows, so it scales with the data and tolerates hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.functions import rev_per_unit, sale_date
from starline.operators.lookup import broadcast_if_bounded
from starline.operators.quantiles import exact_quantiles
from starline.plans.reports import MODEL_CATEGORY_SQL, REV_PER_UNIT_SQL, SALE_DATE_SQL
from starline.plans.silver import build_silver
from starline.schema import BRONZE_COLUMNS, SENDER_COLUMNS
from starline.sources.tables import read_source


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "bronze_car_sales")


# -- repeated rows -------------------------------------------------------------

def exact_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in all 14 columns, with their count.

    Hardly any row repeats, so grouping before the shuffle would only fill each task's
    memory with the rows of its files.
    """
    return (bronze.repartition(*BRONZE_COLUMNS).groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def exact_duplicate_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicate_rows(_bronze(spark, data_dir))


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in BRONZE_COLUMNS)}, count(*) AS copies
FROM bronze_car_sales GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_sale_grains(bronze: DataFrame) -> DataFrame:
    """Sale grains occurring more than once in a batch, with the number of distinct
    (Revenue, Units_Sold) pairs among them (NULL equal to NULL)."""
    grain = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]
    return (bronze.groupBy("batch_id", *grain)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("Revenue", "Units_Sold")).alias("variants"))
            .filter(F.col("rows") > 1))


def duplicate_sale_grains_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_sale_grains(_bronze(spark, data_dir))


DUPLICATE_SALE_GRAINS_SQL = """
SELECT batch_id, Branch_ID, Dealer_ID, Model_ID, Date_ID, count(*) AS rows,
       count(DISTINCT (Revenue, Units_Sold)) AS variants
FROM bronze_car_sales GROUP BY ALL HAVING count(*) > 1
"""


# -- members and dates -----------------------------------------------------------

def _named_members(bronze: DataFrame) -> DataFrame:
    return bronze.select("batch_id", "ingested_at", F.lit("branch").alias("member"),
                         F.col("Branch_ID").alias("business_key"),
                         F.col("BranchName").alias("name")).unionByName(
        bronze.select("batch_id", "ingested_at", F.lit("dealer").alias("member"),
                      F.col("Dealer_ID").alias("business_key"),
                      F.col("DealerName").alias("name")))


def conflicting_member_names(bronze: DataFrame) -> DataFrame:
    """Branch and dealer IDs carrying more than one distinct name within a batch,
    the names in ascending order and the one the dimension's rule keeps."""
    rows = _named_members(bronze).filter(F.col("business_key").isNotNull())
    per_key = rows.groupBy("batch_id", "member", "business_key").agg(
        F.count_distinct("name").alias("_names"),
        F.max(F.struct("ingested_at", "name")).alias("_latest"))
    conflicted = per_key.filter(F.col("_names") > 1)
    names = (rows.filter(F.col("name").isNotNull())
             .select("batch_id", "member", "business_key", "name").distinct()
             .join(conflicted.select("batch_id", "member", "business_key"),
                   ["batch_id", "member", "business_key"], "left_semi")
             .groupBy("batch_id", "member", "business_key")
             .agg(F.array_sort(F.collect_list("name")).alias("names")))
    return conflicted.join(names, ["batch_id", "member", "business_key"]).select(
        "batch_id", "member", "business_key", "names", F.col("_latest.name").alias("chosen"))


def conflicting_member_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_member_names(_bronze(spark, data_dir))


CONFLICTING_MEMBER_NAMES_SQL = """
WITH r AS (
  SELECT batch_id, ingested_at, 'branch' AS member, Branch_ID AS business_key, BranchName AS name
  FROM bronze_car_sales
  UNION ALL
  SELECT batch_id, ingested_at, 'dealer', Dealer_ID, DealerName FROM bronze_car_sales)
SELECT batch_id, member, business_key,
       list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       arg_max_null(name, (ingested_at, name IS NOT NULL, coalesce(name, ''))) AS chosen
FROM r WHERE business_key IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT name) > 1
"""


def member_name_history(bronze: DataFrame) -> DataFrame:
    """Every (Branch_ID, BranchName) seen, with first and last ingest time and rows."""
    return (bronze.filter(F.col("Branch_ID").isNotNull() & F.col("BranchName").isNotNull())
            .groupBy("Branch_ID", "BranchName")
            .agg(F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("rows")))


def member_name_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_name_history(_bronze(spark, data_dir))


MEMBER_NAME_HISTORY_SQL = """
SELECT Branch_ID, BranchName, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       count(*) AS rows
FROM bronze_car_sales WHERE Branch_ID IS NOT NULL AND BranchName IS NOT NULL GROUP BY ALL
"""


def date_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Date IDs whose rows carry more than one real calendar date, with the dates,
    the number of dated rows and the earliest date (the one the dimension keeps)."""
    dated = (bronze.filter(F.col("Date_ID").isNotNull())
             .select("Date_ID", sale_date("Year", "Month", "Day").alias("d"))
             .filter(F.col("d").isNotNull()))
    per_date = dated.groupBy("Date_ID", "d").agg(F.count(F.lit(1)).alias("_n"))
    return (per_date.groupBy("Date_ID")
            .agg(F.count(F.lit(1)).alias("_dates"),
                 F.array_sort(F.collect_list("d")).alias("dates"),
                 F.sum("_n").alias("rows"), F.min("d").alias("full_date"))
            .filter(F.col("_dates") > 1)
            .select("Date_ID", "dates", F.col("rows").cast("long"), "full_date"))


def date_id_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_id_conflicts(_bronze(spark, data_dir))


DATE_ID_CONFLICTS_SQL = f"""
WITH d AS (SELECT Date_ID, {SALE_DATE_SQL} AS d FROM bronze_car_sales WHERE Date_ID IS NOT NULL)
SELECT Date_ID, list_sort(list(DISTINCT d)) AS dates, count(*) AS rows, min(d) AS full_date
FROM d WHERE d IS NOT NULL GROUP BY Date_ID HAVING count(DISTINCT d) > 1
"""


def model_id_anomalies(bronze: DataFrame) -> DataFrame:
    """Rows and distinct IDs per model-ID shape; all five shapes are always listed."""
    m = F.col("Model_ID")
    kind = (F.when(m.isNull(), "null").when(m == "", "empty")
            .when(m.startswith("-"), "leading_hyphen")
            .when(~m.contains("-"), "no_hyphen").otherwise("ok"))
    kinds = ["null", "empty", "leading_hyphen", "no_hyphen", "ok"]
    tagged = bronze.select(m, kind.alias("kind"))
    wide = tagged.agg(*[
        agg for k in kinds for agg in (
            F.count(F.when(F.col("kind") == k, 1)).alias(f"rows_{k}"),
            F.count_distinct(F.when(F.col("kind") == k, m)).alias(f"ids_{k}"))])
    stacked = ", ".join(f"'{k}', rows_{k}, ids_{k}" for k in kinds)
    return wide.select(F.expr(f"stack({len(kinds)}, {stacked}) AS (kind, rows, distinct_ids)"))


def model_id_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_id_anomalies(_bronze(spark, data_dir))


MODEL_ID_ANOMALIES_SQL = """
WITH k AS (
  SELECT Model_ID, CASE WHEN Model_ID IS NULL THEN 'null' WHEN Model_ID = '' THEN 'empty'
                        WHEN starts_with(Model_ID, '-') THEN 'leading_hyphen'
                        WHEN strpos(Model_ID, '-') = 0 THEN 'no_hyphen' ELSE 'ok' END AS kind
  FROM bronze_car_sales),
kinds AS (SELECT unnest(['null', 'empty', 'leading_hyphen', 'no_hyphen', 'ok']) AS kind)
SELECT kinds.kind, count(k.kind) AS rows, count(DISTINCT k.Model_ID) AS distinct_ids
FROM kinds LEFT JOIN k ON k.kind = kinds.kind GROUP BY kinds.kind
"""


# -- per batch profiles ------------------------------------------------------------

def null_profile_by_batch(bronze: DataFrame) -> DataFrame:
    """Rows and NULL count of each of the 12 sender columns per batch."""
    wide = bronze.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in SENDER_COLUMNS])
    return wide.unpivot(["batch_id", "rows"], SENDER_COLUMNS, "column_name", "nulls") \
        .select("batch_id", "column_name", "rows", "nulls")


def null_profile_by_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_by_batch(_bronze(spark, data_dir))


NULL_PROFILE_BY_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT batch_id, '{c}' AS column_name, count(*) AS rows, count(*) - count(\"{c}\") AS nulls "
    f"FROM bronze_car_sales GROUP BY batch_id" for c in SENDER_COLUMNS)


def measure_anomalies(bronze: DataFrame) -> DataFrame:
    """Per batch: rows with negative revenue, zero units, missing measures, or no
    defined revenue per unit."""
    rpu = rev_per_unit("Revenue", "Units_Sold")
    return bronze.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Revenue") < 0, 1)).alias("negative_revenue"),
        F.count(F.when(F.col("Units_Sold") == 0, 1)).alias("zero_units"),
        F.count(F.when(F.col("Revenue").isNull(), 1)).alias("null_revenue"),
        F.count(F.when(F.col("Units_Sold").isNull(), 1)).alias("null_units"),
        F.count(F.when(rpu.isNull(), 1)).alias("unpriced"))


def measure_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_anomalies(_bronze(spark, data_dir))


MEASURE_ANOMALIES_SQL = f"""
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE Revenue < 0) AS negative_revenue,
       count(*) FILTER (WHERE Units_Sold = 0) AS zero_units,
       count(*) FILTER (WHERE Revenue IS NULL) AS null_revenue,
       count(*) FILTER (WHERE Units_Sold IS NULL) AS null_units,
       count(*) FILTER (WHERE ({REV_PER_UNIT_SQL}) IS NULL) AS unpriced
FROM bronze_car_sales GROUP BY batch_id
"""


def late_arriving_sales(bronze: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per batch: rows, rows with a real sale date, rows landed more than
    ``late_after_days`` after the sale, and the largest lag in days."""
    lag = F.datediff(F.to_date("ingested_at"), sale_date("Year", "Month", "Day"))
    return bronze.select("batch_id", lag.alias("_lag")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_lag").alias("dated_rows"),
        F.count(F.when(F.col("_lag") > late_after_days, 1)).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"))


def late_arriving_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arriving_sales(_bronze(spark, data_dir))


LATE_ARRIVING_SALES_SQL = f"""
WITH l AS (SELECT batch_id, CAST(ingested_at AS DATE) - {SALE_DATE_SQL} AS lag FROM bronze_car_sales)
SELECT batch_id, count(*) AS rows, count(lag) AS dated_rows,
       count(*) FILTER (WHERE lag > 30) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY batch_id
"""


def batch_row_reconciliation(bronze: DataFrame, manifest: DataFrame) -> DataFrame:
    """Declared against landed row counts for every loaded or present batch."""
    loaded = (manifest.filter(F.col("status") == "loaded")
              .groupBy("batch_id").agg(F.max("declared_rows").alias("declared_rows"))
              .withColumn("in_manifest", F.lit(True)))
    landed = bronze.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    both = loaded.join(landed, "batch_id", "full_outer")
    return both.select(
        "batch_id", F.col("declared_rows").cast("long"),
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
        (F.coalesce(F.col("actual_rows"), F.lit(0)) - F.col("declared_rows")).cast("long")
        .alias("difference"),
        F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"))


def batch_row_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_row_reconciliation(_bronze(spark, data_dir),
                                    read_source(spark, data_dir, "sales_batches"))


BATCH_ROW_RECONCILIATION_SQL = """
WITH m AS (SELECT batch_id, max(declared_rows) AS declared_rows FROM sales_batches
           WHERE status = 'loaded' GROUP BY batch_id),
b AS (SELECT batch_id, count(*) AS actual_rows FROM bronze_car_sales GROUP BY batch_id)
SELECT coalesce(m.batch_id, b.batch_id) AS batch_id, m.declared_rows,
       coalesce(b.actual_rows, 0) AS actual_rows,
       coalesce(b.actual_rows, 0) - m.declared_rows AS difference,
       m.batch_id IS NOT NULL AS in_manifest
FROM m FULL OUTER JOIN b ON m.batch_id = b.batch_id
"""


# -- outliers --------------------------------------------------------------------

def rev_per_unit_outliers(silver: DataFrame, fence: float = 3.0) -> DataFrame:
    """Sales whose revenue per unit lies outside [q1 − fence·IQR, q3 + fence·IQR]
    of their model category, quartiles interpolated exactly."""
    q = exact_quantiles(silver, "model_category", "RevPerUnit", [0.25, 0.75], ["q1", "q3"])
    bounds = q.select(F.col("model_category").alias("_cat"),
                      (F.col("q1") - fence * (F.col("q3") - F.col("q1"))).alias("low"),
                      (F.col("q3") + fence * (F.col("q3") - F.col("q1"))).alias("high"))
    bounds = broadcast_if_bounded(bounds, 1_000_000)
    return (silver.join(bounds, silver["model_category"].eqNullSafe(F.col("_cat")), "inner")
            .filter((F.col("RevPerUnit") < F.col("low")) | (F.col("RevPerUnit") > F.col("high")))
            .select("batch_id", "Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue",
                    "Units_Sold", "RevPerUnit", "model_category", "low", "high"))


def rev_per_unit_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev_per_unit_outliers(build_silver(_bronze(spark, data_dir)))


REV_PER_UNIT_OUTLIERS_SQL = f"""
WITH s AS (SELECT *, {MODEL_CATEGORY_SQL} AS model_category, {REV_PER_UNIT_SQL} AS RevPerUnit
           FROM bronze_car_sales),
q AS (SELECT model_category, quantile_cont(RevPerUnit, 0.25) AS q1, quantile_cont(RevPerUnit, 0.75) AS q3
      FROM s WHERE RevPerUnit IS NOT NULL GROUP BY model_category),
b AS (SELECT model_category, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT s.batch_id, s.Branch_ID, s.Dealer_ID, s.Model_ID, s.Date_ID, s.Revenue, s.Units_Sold,
       s.RevPerUnit, s.model_category, b.low, b.high
FROM s JOIN b ON s.model_category IS NOT DISTINCT FROM b.model_category
WHERE s.RevPerUnit < b.low OR s.RevPerUnit > b.high
"""


DISTINCT_BRONZE_ROWS_SQL = "SELECT DISTINCT * FROM bronze_car_sales"


def late_sales_by_branch(bronze: DataFrame, days: int = 30) -> DataFrame:
    """Per branch and month of sale, the revenue that arrived more than ``days`` days after the sale.

    Only rows with a real sale date count.  ``late_share`` is NULL where revenue is NULL or 0.
    """
    late = F.date_diff(F.col("ingested_at").cast("date"), F.col("_sold")) > days
    return (bronze.withColumn("_sold", sale_date()).filter(F.col("_sold").isNotNull())
            .groupBy("Branch_ID", "Year", "Month")
            .agg(F.sum("Revenue").alias("revenue"),
                 F.coalesce(F.sum(F.when(late, F.col("Revenue"))), F.lit(0)).cast("long").alias("late_revenue"))
            .withColumn("late_share", F.try_divide(F.col("late_revenue").cast("double"), F.col("revenue").cast("double"))))


def late_sales_by_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_sales_by_branch(_bronze(spark, data_dir))


LATE_SALES_BY_BRANCH_SQL = f"""
WITH s AS (SELECT *, {SALE_DATE_SQL} AS sold FROM bronze_car_sales),
g AS (SELECT Branch_ID, "Year", "Month", CAST(sum(Revenue) AS BIGINT) AS revenue,
             CAST(coalesce(sum(Revenue) FILTER (WHERE date_diff('day', sold, ingested_at::DATE) > 30), 0) AS BIGINT) AS late_revenue
      FROM s WHERE sold IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN revenue <> 0 THEN CAST(late_revenue AS DOUBLE) / revenue END AS late_share FROM g
"""
