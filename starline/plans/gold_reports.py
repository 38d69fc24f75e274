"""Reports read from the gold star: facts joined to their dimension members.

Every report runs an initial load of all bronze rows into a fresh warehouse and
then queries the stored tables, joining the fact table to the dimensions it
needs.  Dimensions of a checked size are broadcast, so the fact table is read
once and never shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.plans.dimensions import BRANCH, DATE, DEALER
from starline.plans.star_jobs import initial_star
from starline.schema import FACT_TABLE
from starline.sources.warehouse import Warehouse


def _join_member(facts: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    side = broadcast_if_bounded(dim.select(F.col(key).alias(f"_{key}"), *columns))
    return facts.join(side, F.col(key) == F.col(f"_{key}"), "left").drop(f"_{key}")


def _star(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (wh.read(FACT_TABLE), wh.read(BRANCH.table), wh.read(DEALER.table), wh.read(DATE.table))


def gold_units_by_year_branch(facts: DataFrame, branches: DataFrame, dates: DataFrame) -> DataFrame:
    """Units per (calendar year of the date member, current branch name)."""
    rows = _join_member(facts, dates, DATE.key, ["full_date"])
    rows = _join_member(rows, branches, BRANCH.key, ["BranchName"])
    return (rows.groupBy(F.year("full_date").alias("Year"), "BranchName")
            .agg(F.sum("Units_Sold").alias("Total_Units"))
            .orderBy(F.asc_nulls_first("Year"), F.desc_nulls_last("Total_Units")))


def gold_units_by_year_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, branches, _, dates = _star(initial_star(spark, data_dir, "gold-units"))
    return gold_units_by_year_branch(facts, branches, dates)


def revenue_by_month_branch(facts: DataFrame, branches: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, units and fact rows per (year, month, branch member)."""
    rows = _join_member(facts, dates, DATE.key, ["full_date"])
    rows = _join_member(rows, branches, BRANCH.key, ["Branch_ID", "BranchName"])
    return (rows.groupBy(F.year("full_date").alias("Year"), F.month("full_date").alias("Month"),
                         "Branch_ID")
            .agg(F.max("BranchName").alias("BranchName"), F.sum("Revenue").alias("revenue"),
                 F.sum("Units_Sold").alias("units"), F.count(F.lit(1)).alias("sales_rows")))


def revenue_by_month_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, branches, _, dates = _star(initial_star(spark, data_dir, "gold-month"))
    return revenue_by_month_branch(facts, branches, dates)


def top_dealers_by_year(facts: DataFrame, dealers: DataFrame, dates: DataFrame,
                        top: int = 10) -> DataFrame:
    """The ``top`` dealers by revenue per calendar year; ties to the smaller Dealer_ID."""
    rows = facts.filter(F.col(DEALER.key).isNotNull())
    rows = _join_member(rows, dates, DATE.key, ["full_date"]).filter(F.col("full_date").isNotNull())
    per_dealer = (rows.groupBy(F.year("full_date").alias("Year"), DEALER.key)
                  .agg(F.sum("Revenue").alias("revenue"))
                  .filter(F.col("revenue").isNotNull()))
    named = _join_member(per_dealer, dealers, DEALER.key, ["Dealer_ID", "DealerName"])
    w = Window.partitionBy("Year").orderBy(F.desc("revenue"), F.asc("Dealer_ID"))
    return (named.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("Year", F.col("rank").cast("int"), "Dealer_ID", "DealerName",
                    F.col("revenue").cast("long")))


def top_dealers_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _, dealers, dates = _star(initial_star(spark, data_dir, "gold-dealers"))
    return top_dealers_by_year(facts, dealers, dates)


def units_by_weekday(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows, units and revenue per ISO day of the week of the date member."""
    rows = _join_member(facts, dates, DATE.key, ["day_of_week"])
    return rows.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("Units_Sold").alias("units"),
        F.sum("Revenue").alias("revenue"))


def units_by_weekday_query(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _, _, dates = _star(initial_star(spark, data_dir, "gold-weekday"))
    return units_by_weekday(facts, dates)


def unresolved_fact_keys(facts: DataFrame) -> DataFrame:
    """Per dimension: fact rows whose key is NULL and the revenue they carry."""
    names = ["branch", "dealer", "model", "date"]
    keys = ["dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key"]
    wide = facts.agg(*[
        a for n, k in zip(names, keys) for a in (
            F.count(F.when(F.col(k).isNull(), 1)).alias(f"rows_{n}"),
            F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("Revenue"))), F.lit(0))
            .cast("long").alias(f"rev_{n}"))])
    stacked = ", ".join(f"'{n}', rows_{n}, rev_{n}" for n in names)
    return wide.select(F.expr(f"stack(4, {stacked}) AS (dimension, null_key_rows, revenue)"))


def unresolved_fact_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _, _, _ = _star(initial_star(spark, data_dir, "gold-unresolved"))
    return unresolved_fact_keys(facts)
