"""Scans and sinks over Parquet paths and catalog tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starline.session import source_path


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under ``path``; the schema comes from the file footers."""
    return spark.read.parquet(path)


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table of a data folder (``<data_dir>/<table>.parquet``)."""
    return scan_parquet(spark, source_path(data_dir, table))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet folder at ``path``, or no rows as long as nothing is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def ingest_csv(spark: SparkSession, src: str, bronze_path: str, batch_id: int,
               quarantine_path: str | None = None) -> DataFrame:
    """Land CSV files with a header as bronze rows of batch ``batch_id``.

    Spark's CSV reader parses the files in parallel against the sender schema;
    rows it cannot fit are kept aside in ``quarantine_path`` (when given) with
    their raw text instead of being loaded.  Returns the landed rows.
    """
    from pyspark.sql import functions as F

    from starline.schema import SENDER_COLUMNS, SENDER_SCHEMA

    schema = T.StructType(list(SENDER_SCHEMA.fields)
                          + [T.StructField("_corrupt", T.StringType())])
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt").option("escape", '"')
           .csv(src)).checkpoint(eager=True)
    good = raw.filter(F.col("_corrupt").isNull()).select(
        *SENDER_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"),
        F.localtimestamp().cast("timestamp_ntz").alias("ingested_at"))
    good.write.mode("append").parquet(bronze_path)
    if quarantine_path is not None:
        raw.filter(F.col("_corrupt").isNotNull()).select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.col("_corrupt").alias("line")) \
            .write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(bronze_path).filter(F.col("batch_id") == batch_id)
