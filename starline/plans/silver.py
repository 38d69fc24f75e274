"""Bronze to silver: every sales row plus its model category and revenue per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starline.functions import model_category, rev_per_unit
from starline.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from starline.session import run_root
from starline.sources.tables import read_source, write_parquet


def build_silver(bronze: DataFrame) -> DataFrame:
    """Add ``model_category`` and ``RevPerUnit``; nothing is filtered or deduplicated.

    A single projection over the scan: no shuffle, and both expressions compile
    into the scan's code-generated stage.
    """
    return bronze.select(
        *BRONZE_COLUMNS,
        model_category("Model_ID").alias("model_category"),
        rev_per_unit("Revenue", "Units_Sold").alias("RevPerUnit"),
    )


def write_silver(silver: DataFrame, path: str) -> DataFrame:
    """Replace the silver dataset at ``path`` and return it as read back by path."""
    write_parquet(silver, path)
    return silver.sparkSession.read.parquet(path).select(*SILVER_COLUMNS)


def silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of a data folder's ``bronze_car_sales`` table, not stored."""
    return build_silver(read_source(spark, data_dir, "bronze_car_sales"))


def build_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all bronze rows, write them as the silver dataset and read it back."""
    path = f"{run_root(spark, 'silver')}/silver/carsales"
    return write_silver(silver_from_bronze(spark, data_dir), path)


BUILD_SILVER_SQL = """
SELECT *,
       CASE WHEN Model_ID IS NULL THEN NULL
            WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
            ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
       CASE WHEN Units_Sold = 0 THEN NULL
            ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END AS RevPerUnit
FROM bronze_car_sales
"""
