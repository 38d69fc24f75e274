"""Delivered batches: their landing order and the split into earlier and newest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_batch_ids(bronze: DataFrame) -> list[int]:
    """Batch ids in landing order; one value per batch reaches the driver."""
    rows = (bronze.groupBy("batch_id").agg(F.min("ingested_at").alias("first_ingested_at"))
            .orderBy("first_ingested_at", "batch_id").select("batch_id").collect())
    return [r[0] for r in rows]


def newest_batch_id(bronze: DataFrame) -> int:
    """The batch landed last: latest first ``ingested_at``, then largest ``batch_id``."""
    row = (bronze.groupBy("batch_id").agg(F.min("ingested_at").alias("first_ingested_at"))
           .orderBy(F.desc("first_ingested_at"), F.desc("batch_id")).select("batch_id").first())
    if row is None:
        raise ValueError("no batches")
    return row[0]


def split_newest(bronze: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(rows of the earlier batches, rows of the newest batch, newest batch id)."""
    newest = newest_batch_id(bronze)
    return (bronze.filter(F.col("batch_id") != F.lit(newest)),
            bronze.filter(F.col("batch_id") == F.lit(newest)), newest)


def split_batches(bronze: DataFrame, path: str) -> Callable[[int], DataFrame]:
    """Store ``bronze`` under ``path``, each batch in a folder of its own, and return what reads a batch.

    Loading many batches in turn thereby reads every row once, not once for each batch.
    """
    bronze.withColumn("_batch", F.col("batch_id")).hint("rebalance", "_batch").write.partitionBy("_batch").parquet(path)
    reader = bronze.sparkSession.read.schema(bronze.schema)

    def rows_of(batch_id: int) -> DataFrame:
        # Rows without a batch belong to none.
        return bronze.limit(0) if batch_id is None else reader.parquet(f"{path}/_batch={batch_id}")

    return rows_of
