"""Upserts expressed as joins that return a table's new contents.

Plain Parquet has no row-level MERGE, so a merge reads the current table, joins
it against the (small) source and yields the full new version, which the caller
writes to a fresh folder.  The source is broadcast when its size is checked to
be bounded, so the target is streamed through a map-side hash join and never
shuffled.  Nothing is deleted: target rows the source does not touch are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.operators.keys import MAX_SORTED_AT_ONCE, assign_next_keys
from starline.operators.lookup import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


class ConflictingMatchError(RuntimeError):
    """Source rows with different values match the same target row."""


class MergeResult:
    """New contents of a table and how the merge changed it.

    ``table`` and the numbers of rows are worked out when they are used.  ``release`` frees
    what the merge keeps in memory for that; call it once they are no longer needed.
    """

    def __init__(self, table: DataFrame, count: Callable[[], tuple[int, int, int]], cached: Sequence[DataFrame] = ()):
        self.table = table
        self._count = count
        self.cached = cached

    @cached_property
    def changes(self) -> tuple[int, int, int]:
        """The numbers of kept, updated and inserted rows."""
        return self._count()

    @property
    def kept(self) -> int:
        return self.changes[0]

    @property
    def updated(self) -> int:
        return self.changes[1]

    @property
    def inserted(self) -> int:
        return self.changes[2]

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def _and(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def upsert_scd1(target: DataFrame, source: DataFrame, business_key: str, key: str,
                attributes: Sequence[str],
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                first_by: Sequence[str] = (), max_source_rows: int | None = None) -> MergeResult:
    """Type-1 upsert of a dimension on its business key.

    ``target`` holds ``key``, ``business_key`` and ``attributes`` with unique,
    non-NULL business keys; ``source`` one row per non-NULL business key.
    Matched members keep their surrogate key and take the source attributes,
    NULL included.  New members get keys after the target's largest, in
    ascending order of the source columns ``first_by``, then of the business key.
    Target-only members are unchanged.  ``max_source_rows``, when the caller knows that
    the source has no more rows, saves counting a small one.
    """
    src = source.select(
        F.col(business_key).alias("_src_bk"),
        *[F.col(a).alias(f"_src_{a}") for a in [*attributes, *first_by]],
        F.lit(True).alias("_src_hit"),
    )
    if max_source_rows is None or max_source_rows > MAX_SORTED_AT_ONCE:
        src = src.checkpoint(eager=True)
        max_source_rows = src.count()
    side = F.broadcast(src) if max_source_rows <= max_broadcast_rows else src
    same = F.col(business_key) == F.col("_src_bk")
    merged = target.join(side, same, "left").select(
        F.col(key), F.col(business_key),
        *[F.when(F.col("_src_hit"), F.col(f"_src_{a}")).otherwise(F.col(a)).alias(a)
          for a in attributes])
    fresh = src.join(target.select(business_key), same, "left_anti").select(
        F.col("_src_bk").alias(business_key), *[F.col(f"_src_{a}").alias(a) for a in [*attributes, *first_by]])
    keyed = assign_next_keys(fresh, [*first_by, business_key], key, target, max_source_rows)

    def count() -> tuple[int, int, int]:
        old, new = F.col(business_key).isNotNull(), F.col("_src_bk").isNotNull()
        return tuple(target.select(business_key).join(src, same, "full").agg(
            F.count_if(old & ~new), F.count_if(old & new), F.count_if(new & ~old)).first())

    return MergeResult(merged.unionByName(keyed.select(key, business_key, *attributes)), count)


def upsert_columns(target: DataFrame, source: DataFrame, on: Sequence[str],
                   update: dict[str, str], max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
                   ) -> DataFrame:
    """Merge on business columns ``on``, setting only the columns in ``update``
    (target column -> source column); other columns keep their target values.

    ``source`` has one row per key.  Its unmatched rows are inserted with the ``on``
    and ``update`` columns, all others NULL.
    """
    values = source.select(*[F.col(c).alias(f"_src_{c}") for c in on],
                           *[F.col(s).alias(f"_new_{t}") for t, s in update.items()],
                           F.lit(True).alias("_src_hit"))
    cond = _and([F.col(c) == F.col(f"_src_{c}") for c in on])
    merged = target.join(broadcast_if_bounded(values, max_broadcast_rows), cond, "left").select(*[
        (F.when(F.col("_src_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
         if c in update else F.col(c))
        for c in target.columns
    ])
    fresh = values.join(target.select(*on), cond, "left_anti").select(*[
        (F.col(f"_src_{f.name}") if f.name in on
         else F.col(f"_new_{f.name}") if f.name in update else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])
    return merged.unionByName(fresh)


def merge_on_grain(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   measures: Sequence[str],
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   source_rows: int | None = None, mixed: bool = True) -> MergeResult:
    """Merge fact rows on a composite grain, NULL matching NULL.

    Every target row whose grain the source holds takes the source measures
    (replaced, not added); target rows outside the source stay; source rows
    whose grain the target lacks are inserted, repeats included.  When source
    rows with different measures match an existing target row the merge raises
    :class:`ConflictingMatchError` before anything is returned.  A caller that knows
    ``source_rows``, or that no grain has different measures in the source (``mixed``
    is False), saves finding out.
    """
    src_key = {k: f"_src_{k}" for k in keys}
    if source_rows is None:
        source_rows = source.count()
    small = source_rows <= max_broadcast_rows
    grains = source_grains(source, keys, measures).withColumnsRenamed(src_key)
    side = F.broadcast(grains) if small else grains
    cond = _and([F.col(k).eqNullSafe(F.col(src_key[k])) for k in keys])

    if mixed:
        differing = grains.filter("_mixed").select(*src_key.values())
        conflict = target.join(F.broadcast(differing) if small else differing, cond).select(*src_key.values()).first()
        if conflict is not None:
            raise ConflictingMatchError(
                f"source rows with different measures match existing grain {tuple(conflict)}")

    # One pass over the target's key columns finds which grains exist, another takes the measures.
    matched = target.select(*keys).join(side.select(*src_key.values(), "_src_rows"), cond).groupBy(
        *src_key.values(), "_src_rows").agg(F.count(F.lit(1)).alias("_target_rows"))
    merged = target.join(side.select(*src_key.values(), "_new"), cond, "left").select(*[
        (F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
         if c in measures else F.col(c))
        for c in target.columns
    ])
    matched_grains = matched.select(*src_key.values())
    if small:
        matched_grains = F.broadcast(matched_grains)
    fresh = source.join(matched_grains, cond, "left_anti").select(*target.columns)

    def count() -> tuple[int, int, int]:
        updated, replaced = matched.agg(F.coalesce(F.sum("_target_rows"), F.lit(0)),
                                        F.coalesce(F.sum("_src_rows"), F.lit(0))).first()
        return target.count() - updated, updated, source_rows - replaced

    return MergeResult(merged.unionByName(fresh), count)


def source_grains(source: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Each grain of ``source`` with its rows, ``_src_rows``, the measures it gives, ``_new``, and
    whether its rows have different ones, ``_mixed``."""
    values = F.struct(*measures)
    low = F.min(values)
    differs = [~low[m].eqNullSafe(F.max(values)[m]) for m in measures]
    return source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_src_rows"), F.max(values).alias("_new"),
                                     reduce(or_, differs).alias("_mixed"))
