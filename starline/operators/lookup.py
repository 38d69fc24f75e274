"""Lookups of surrogate keys, broadcasting only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we ship to every executor.  A dimension row is a key, a
# business key and one or two short attributes, so this bounds a broadcast to
# a few hundred megabytes; above it the join shuffles and adaptive execution
# splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is provably small, else leave the choice to Spark."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def lookup_key(rows: DataFrame, dim: DataFrame, business_key: str, key: str,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
               dim_rows: int | None = None) -> DataFrame:
    """Left equi-join attaching ``dim``'s surrogate key to each row, NULL when absent.

    ``dim`` has one row per business key, so the row count is preserved; a NULL
    business key never matches.  ``dim_rows``, when the caller knows it, saves
    counting the dimension for the broadcast check.
    """
    side = dim.select(F.col(business_key).alias("_lookup_bk"), F.col(key))
    if dim_rows is None:
        side = broadcast_if_bounded(side, max_broadcast_rows)
    elif dim_rows <= max_broadcast_rows:
        side = F.broadcast(side)
    return rows.join(side, F.col(business_key) == F.col("_lookup_bk"), "left").drop("_lookup_bk")
