"""Column names, types and the star's table layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns a sender writes, in file order.
SENDER_COLUMNS = [
    "Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold", "Date_ID",
    "Day", "Month", "Year", "BranchName", "DealerName", "Product_Name",
]

SENDER_SCHEMA = T.StructType([
    T.StructField("Branch_ID", T.StringType()),
    T.StructField("Dealer_ID", T.StringType()),
    T.StructField("Model_ID", T.StringType()),
    T.StructField("Revenue", T.LongType()),
    T.StructField("Units_Sold", T.LongType()),
    T.StructField("Date_ID", T.StringType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("BranchName", T.StringType()),
    T.StructField("DealerName", T.StringType()),
    T.StructField("Product_Name", T.StringType()),
])

# Numeric sender columns and the Spark type each must fit.
NUMERIC_SENDER_COLUMNS = {
    "Revenue": "bigint", "Units_Sold": "bigint", "Day": "int", "Month": "int", "Year": "int",
}

# Header line of a landing CSV file.
CSV_HEADER = ",".join(SENDER_COLUMNS)

BRONZE_COLUMNS = SENDER_COLUMNS + ["batch_id", "ingested_at"]

BRONZE_SCHEMA = T.StructType(
    list(SENDER_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType()), T.StructField("ingested_at", T.TimestampNTZType())]
)

SILVER_COLUMNS = BRONZE_COLUMNS + ["model_category", "RevPerUnit"]

MEASURES = ["Revenue", "Units_Sold", "RevPerUnit"]

FACT_KEYS = ["dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key"]

FACT_COLUMNS = MEASURES + FACT_KEYS

FACT_SCHEMA = T.StructType([
    T.StructField("Revenue", T.LongType()),
    T.StructField("Units_Sold", T.LongType()),
    T.StructField("RevPerUnit", T.DoubleType()),
    T.StructField("dim_branch_key", T.LongType()),
    T.StructField("dim_dealer_key", T.LongType()),
    T.StructField("dim_model_key", T.LongType()),
    T.StructField("dim_date_key", T.LongType()),
])

FACT_TABLE = "factsales"
SILVER_TABLE = "carsales"
