"""Exact per-group quantiles without holding a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window ordered within a group sorts the whole group
in one task.  Here the rows are globally sorted by (group, value) with the
same range-partitioned numbering as surrogate keys, so a group that holds a
large share of the rows spans many partitions.  Each group's first row number
and size then locate the rows at the requested ranks, and only those rows
take part in the interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.operators.keys import assign_dense_keys
from starline.operators.lookup import broadcast_if_bounded


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """One row per ``group`` value (NULL included) with the linearly interpolated
    quantile of ``value`` at each of ``probs``: the value at position p·(n − 1),
    counting from 0 in ascending order.  NULL values are ignored; ``n`` is the
    count of the others, returned as ``n``."""
    vals = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")) \
        .filter(F.col("_v").isNotNull())
    ranked = assign_dense_keys(vals, [F.col("_g"), F.col("_v")], "_rank")
    stats = ranked.groupBy("_g").agg(F.min("_rank").alias("_start"), F.count(F.lit(1)).alias("n"))
    wanted = []
    for p, name in zip(probs, names):
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        wanted.append(F.struct(F.floor(h).cast("long").alias("lo"),
                               F.ceil(h).cast("long").alias("hi"),
                               (h - F.floor(h)).alias("frac")).alias(name))
    stats = stats.select(F.col("_g").alias("_sg"), "_start", "n", *wanted).checkpoint(eager=True)
    positions = F.array(*[F.col(f"{n}.{b}") for n in names for b in ("lo", "hi")])
    picked = (ranked.join(broadcast_if_bounded(stats, 1_000_000),
                          F.col("_g").eqNullSafe(F.col("_sg")), "inner")
              .select(F.col("_g").alias("_pg"), (F.col("_rank") - F.col("_start")).alias("_pos"),
                      "_v", positions.alias("_want"))
              .filter(F.array_contains(F.col("_want"), F.col("_pos"))))
    at = picked.groupBy("_pg").agg(F.map_from_entries(
        F.collect_list(F.struct("_pos", "_v"))).alias("_at"))
    out = stats.join(at, F.col("_sg").eqNullSafe(F.col("_pg")), "left").select(
        F.col("_sg").alias(group), "n",
        *[(F.element_at("_at", F.col(f"{n}.lo"))
           + F.col(f"{n}.frac") * (F.element_at("_at", F.col(f"{n}.hi"))
                                   - F.element_at("_at", F.col(f"{n}.lo")))).alias(n)
          for n in names])
    return out
