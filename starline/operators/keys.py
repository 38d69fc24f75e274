"""Dense surrogate keys without a single-task window.

``row_number() OVER (ORDER BY key)`` would pull every row into one task.  Here
the rows are range-partitioned and sorted by the order columns, each row records
its partition and its position inside it, and the partitioned rows are
checkpointed so that the sampled range boundaries cannot change between the two
passes.  One count per partition reaches the driver; the running sum of those
counts is each partition's offset.  Only rows known to be few are numbered by one
sort, which takes no pass of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits

# So many members of a dimension, a few megabytes, may be sorted in one task.
MAX_SORTED_AT_ONCE = 100_000


def assign_dense_keys(members: DataFrame, order_by: Sequence[str | Column], key: str,
                      base: int = 0) -> DataFrame:
    """Add ``key`` numbering the rows ``base + 1``, ``base + 2``, … in ascending order.

    Rows equal in every order column get distinct, arbitrary consecutive keys, so
    order on a unique column set to make keys repeatable.  The result does not
    depend on how ``members`` is partitioned.
    """
    checkpoint_root(members.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = (
        members.orderBy(*[c.asc_nulls_first() for c in order_cols])
        .withColumn("_key_part", F.spark_partition_id())
        .withColumn("_key_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r["_key_part"], r["_rows"])
        for r in ordered.groupBy("_key_part").agg(F.count(F.lit(1)).alias("_rows")).collect()
    )
    out_cols = [c for c in ordered.columns if c not in ("_key_part", "_key_pos")]
    if not counts:
        return ordered.select(*out_cols, F.lit(None).cast("long").alias(key))
    # One offset for each partition number, those without rows included.
    offsets = [base] * (counts[-1][0] + 1)
    running = base
    for part, rows in counts:
        offsets[part] = running
        running += rows
    offset_of = F.lit(offsets)
    position = F.col("_key_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return ordered.select(
        *out_cols,
        (offset_of[F.col("_key_part")] + position + F.lit(1)).cast("long").alias(key),
    )


def assign_next_keys(members: DataFrame, order_by: Sequence[str], key: str, target: DataFrame,
                     max_members: int) -> DataFrame:
    """Number ``members`` as :func:`assign_dense_keys` does, on from the largest ``key`` of ``target``.

    There are at most ``max_members`` of them.  If these are few, nothing runs until the
    result is used.
    """
    top = target.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_top"))
    if max_members > MAX_SORTED_AT_ONCE:
        return assign_dense_keys(members, order_by, key, base=top.first()[0])
    place = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]))
    return members.withColumn("_place", place).crossJoin(F.broadcast(top)).withColumn(
        key, F.col("_top") + F.col("_place")).drop("_top", "_place")
