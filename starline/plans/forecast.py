"""Forecast of monthly units per branch from the gold star.

Per branch, an ordinary least-squares trend is fitted to its monthly units and
extended ``horizon`` months past the last month of the whole history.  Months without
sales, from a branch's first month on, count as 0 units.  The fit needs only five sums
per branch (n, Σx, Σy, Σxy, Σx²), computed in one grouped aggregate, so no branch's
history is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.plans.dimensions import BRANCH, DATE
from starline.plans.star_jobs import initial_star
from starline.schema import FACT_TABLE


def monthly_branch_units(facts: DataFrame, branches: DataFrame, dates: DataFrame) -> DataFrame:
    """Units per branch member and calendar month (first day of the month)."""
    d = broadcast_if_bounded(dates.select(F.col(DATE.key).alias("_dk"), "full_date"))
    b = broadcast_if_bounded(branches.select(F.col(BRANCH.key).alias("_bk"), "Branch_ID"))
    rows = (facts.join(d, F.col(DATE.key) == F.col("_dk"))
            .join(b, F.col(BRANCH.key) == F.col("_bk"))
            .filter(F.col("full_date").isNotNull()))
    return (rows.groupBy("Branch_ID", F.trunc("full_date", "month").alias("month"))
            .agg(F.sum(F.coalesce(F.col("Units_Sold"), F.lit(0))).alias("units")))


def forecast_monthly_units(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of the next ``horizon`` months per branch."""
    last_month = monthly.agg(F.max("month")).first()[0]
    if last_month is None:
        return monthly.sparkSession.createDataFrame(
            [], "Branch_ID string, month date, forecast_units double, history_months bigint")
    x = F.months_between(F.col("month"), F.lit(last_month)).cast("double")
    y = F.col("units").cast("double")
    # Months without sales add nothing to Σy and Σxy; the other sums follow from the first
    # month alone, since x runs from 1 - n to 0.
    n = F.col("n")
    fit = (monthly.groupBy("Branch_ID")
           .agg((1 - F.min(x)).cast("long").alias("n"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
           .withColumn("sx", -n * (n - 1) / 2).withColumn("sxx", n * (n - 1) * (2 * n - 1) / 6))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.select("Branch_ID", "n", slope.alias("slope"),
                     (F.col("sy") / F.col("n")).alias("mean_y"),
                     (F.col("sx") / F.col("n")).alias("mean_x"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    value = F.col("mean_y") + F.col("slope") * (F.col("step").cast("double") - F.col("mean_x"))
    return ahead.select(
        "Branch_ID", F.add_months(F.lit(last_month), F.col("step")).alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_units"),
        F.col("n").alias("history_months"))


def forecast_branch_monthly_units_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = initial_star(spark, data_dir, "forecast")
    monthly = monthly_branch_units(wh.read(FACT_TABLE), wh.read(BRANCH.table), wh.read(DATE.table))
    return forecast_monthly_units(monthly)
