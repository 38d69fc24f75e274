"""Cheap estimates over the sales rows with stated error bounds.

Each estimate is a mergeable sketch computed with partial aggregation, so its
memory per group is fixed however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.plans.silver import build_silver
from starline.sources.tables import read_source


def approx_dealers_per_branch(bronze: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct dealers per branch by HyperLogLog++ with ``relative_sd`` standard error.

    At 1% the 10% bound is ten standard errors away; small counts are counted
    almost exactly by the sketch's sparse representation.
    """
    return (bronze.filter(F.col("Branch_ID").isNotNull()).groupBy("Branch_ID")
            .agg(F.approx_count_distinct("Dealer_ID", relative_sd).cast("long")
                 .alias("dealers_estimate")))


def approx_dealers_per_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_dealers_per_branch(read_source(spark, data_dir, "bronze_car_sales"))


def approx_rev_per_unit_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per unit per model category.

    ``percentile_approx`` returns values of the data whose rank is within
    n / ``accuracy`` of the exact rank; 10,000 keeps that well inside 1% of n.
    """
    priced = silver.filter(F.col("RevPerUnit").isNotNull())
    return priced.groupBy("model_category").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.percentile_approx("RevPerUnit", [0.5, 0.9, 0.99], accuracy).alias("_q")).select(
        "model_category", "priced_rows", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_rev_per_unit_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rev_per_unit_quantiles(build_silver(read_source(spark, data_dir,
                                                                  "bronze_car_sales")))


def approx_model_heavy_hitters(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Models holding at least ``min_share`` of all units sold, with their units.

    The per-model sums are pre-aggregated on the map side, so the shuffle carries
    one row per model and task whatever the skew; the result is exact, which is
    within any stated error.  ``min_share`` of 1% reports every model above 2% of
    the units and none below 0.5%.
    """
    units = F.coalesce(F.col("Units_Sold"), F.lit(0))
    per_model = (bronze.filter(F.col("Model_ID").isNotNull()).groupBy("Model_ID")
                 .agg(F.sum(units).alias("units")))
    total = bronze.filter(F.col("Model_ID").isNotNull()).agg(F.sum(units)).first()[0] or 0
    return (per_model.filter(F.col("units") >= F.lit(min_share * total))
            .select("Model_ID", F.col("units").cast("long").alias("units_estimate")))


def approx_model_heavy_hitters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_model_heavy_hitters(read_source(spark, data_dir, "bronze_car_sales"))
