"""Streaming jobs run to completion over a data folder's tables.

Each runs its stream with an available-now trigger over the table's files,
waits until every row has been read and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starline.schema import BRONZE_COLUMNS, FACT_COLUMNS, FACT_TABLE, SENDER_COLUMNS, SILVER_COLUMNS
from starline.session import run_root, source_path
from starline.sources.tables import read_source
from starline.sources.warehouse import Warehouse


def _glob(data_dir: str, table: str) -> str:
    # A glob naming exactly the table's file or folder, which the file source lists.
    path = source_path(data_dir, table)
    return path[:-1] + "[" + path[-1] + "]"


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
