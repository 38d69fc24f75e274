"""Loading the star: initial loads, incremental batches and load histories.

A load computes every new table version before publishing any, writes the four
dimensions before the fact, and publishes each table only once its version
folder is complete.  Keys of new members always continue from the stored
table's maximum; a flag only chooses between rebuilding and upserting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starline.operators.lookup import DEFAULT_BROADCAST_ROWS
from starline.operators.merge import ConflictingMatchError, MergeResult, merge_on_grain, source_grains
from starline.plans.dimensions import DIMENSIONS, DimensionSpec, build_dimension, upsert_dimension
from starline.plans.facts import fact_rows
from starline.plans.silver import build_silver
from starline.schema import FACT_KEYS, FACT_SCHEMA, FACT_TABLE, MEASURES, SILVER_COLUMNS, SILVER_TABLE
from starline.sources.parts import buckets_of, part_number, parts_of, select_parts
from starline.sources.warehouse import Warehouse

STAR_TABLES = tuple(d.table for d in DIMENSIONS) + (FACT_TABLE,)

CHANGE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kept", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("inserted", T.LongType()),
])

# Called once the four dimensions, and again once the fact, are published:
# {table name: version path}.
CommitHook = Callable[[Mapping[str, str]], None]


@dataclass
class StepResult:
    """Version folders a load published and the changes it made per table."""

    paths: dict[str, str] = field(default_factory=dict)
    changes: dict[str, tuple[int, int, int]] = field(default_factory=dict)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_version(wh: Warehouse, path: str | None, schema: T.StructType) -> DataFrame:
    if path is None:
        return _empty(wh.spark, schema)
    return wh.spark.read.schema(schema).parquet(path)


def current_versions(wh: Warehouse) -> dict[str, str | None]:
    """Location of each star table's current version, None when it does not exist."""
    return {t: wh.location(t) for t in STAR_TABLES}


def load_star(wh: Warehouse, batch_rows: DataFrame, incremental: bool = True,
              versions: Mapping[str, str | None] | None = None,
              done: Mapping[str, str] | None = None,
              on_commit: CommitHook | None = None,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
              count_changes: bool = True, stored: bool = False) -> StepResult:
    """Apply one batch of bronze rows to all five star tables.

    ``incremental=False`` rebuilds every table from this batch alone, keys from 1.
    ``incremental=True`` upserts the four dimensions and merges the facts on
    their four keys; a missing table counts as empty.  ``versions`` names the
    version each table starts from (default: the catalog's current ones).
    ``done`` lists tables this batch already committed (a resumed load) with
    their versions; they are not applied again.  A conflicting fact match
    raises before any table is published.  A rebuild publishes all tables together once
    the last is written, so readers and a failed load keep the old star.
    ``count_changes=False`` leaves out the result's ``changes``, for which tables are read again.
    ``stored`` rows come straight from a file of their own and aren't kept in memory as well.
    """
    if versions is None:
        versions = current_versions(wh)
    done = dict(done or {})
    silver = build_silver(batch_rows)
    if not stored:
        silver.persist()
    results: dict[str, MergeResult] = {}
    try:
        batch_size = silver.count()

        def load_dimension(spec: DimensionSpec) -> tuple[str, int]:
            if spec.table in done:
                path = done[spec.table]
            else:
                if incremental:
                    target = read_version(wh, versions.get(spec.table), spec.schema)
                    result = upsert_dimension(target, silver, spec, max_broadcast_rows, batch_size)
                else:
                    table = build_dimension(silver, spec)
                    result = MergeResult(table, lambda: (0, 0, table.count()))
                results[spec.table] = result
                path = wh.stage(result.table, spec.table)
            return path, read_version(wh, path, spec.schema).count()

        # The four dimensions are independent: their jobs run concurrently.
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            loaded = dict(zip([d.name for d in DIMENSIONS], pool.map(load_dimension, DIMENSIONS)))
        staged = {d.table: loaded[d.name][0] for d in DIMENSIONS if d.table not in done}

        if FACT_TABLE not in done:
            dims = {d.name: read_version(wh, loaded[d.name][0], d.schema) for d in DIMENSIONS}
            source = fact_rows(silver, dims, max_broadcast_rows, {name: rows for name, (_, rows) in loaded.items()})
            current = versions.get(FACT_TABLE)
            if incremental and current:
                results[FACT_TABLE], changed = merge_facts(wh, current, source, max_broadcast_rows)
                staged[FACT_TABLE] = wh.stage_changed_parts(results[FACT_TABLE].table, current, changed)
            else:
                results[FACT_TABLE] = MergeResult(source, lambda: (0, 0, batch_size))
                staged[FACT_TABLE] = wh.stage(source, FACT_TABLE)
        changes = {t: results[t].changes for t in STAR_TABLES if t in results} if count_changes else {}
    finally:
        for result in results.values():
            result.release()
        if not stored:
            silver.unpersist()

    # A rebuild renumbers all keys: readers switch to the five new tables together.
    facts = {FACT_TABLE: staged.pop(FACT_TABLE)} if incremental and FACT_TABLE in staged else {}
    for tables in (staged, facts):
        if tables:
            wh.publish(tables)
            if on_commit is not None:
                on_commit(tables)
    return StepResult({**done, **staged, **facts}, changes)


def merge_facts(wh: Warehouse, version: str | None, source: DataFrame,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[MergeResult, list[int]]:
    """Merge fact rows into a stored version of the fact table, reading only the parts they lie in.

    The result's table holds those parts whole, and their numbers come with it; its counts
    are those of the full table.  Without a version all parts are new.
    """
    if version is None:
        return MergeResult(source, lambda: (0, 0, source.count())), []
    source = source.persist()
    touched, source_rows, mixed = source_grains(source, FACT_KEYS, MEASURES).agg(
        F.collect_set(part_number(buckets_of(version))), F.coalesce(F.sum("_src_rows"), F.lit(0)), F.max("_mixed")).first()
    target = read_version(wh, select_parts(version, touched), FACT_SCHEMA)
    try:
        merge = merge_on_grain(target, source, FACT_KEYS, MEASURES, max_broadcast_rows, source_rows, bool(mixed))
    except ConflictingMatchError:
        source.unpersist()
        raise
    untouched = select_parts(version, parts_of(version).keys() - set(touched))

    def count() -> tuple[int, int, int]:
        return merge.kept + read_version(wh, untouched, FACT_SCHEMA).count(), merge.updated, merge.inserted

    return MergeResult(merge.table, count, [source]), touched


def load_star_initial(wh: Warehouse, bronze: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> dict[str, str]:
    """Initial load from all ``bronze`` rows, replacing whatever existed.

    Writes silver, then the four dimensions, then the fact (its keys looked up in
    the dimensions as written), and only then points the catalog at all five new
    versions.
    """
    wh.ensure_namespaces()
    silver_path = wh.stage(build_silver(bronze), SILVER_TABLE, layer="silver")
    wh.publish({SILVER_TABLE: silver_path}, layer="silver")
    silver = wh.spark.read.parquet(silver_path).select(*SILVER_COLUMNS)
    # The four dimensions are independent: they are built and written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        staged = list(pool.map(lambda spec: wh.stage(build_dimension(silver, spec), spec.table),
                               DIMENSIONS))
    paths: dict[str, str] = {spec.table: path for spec, path in zip(DIMENSIONS, staged)}
    dims = {spec.name: wh.spark.read.parquet(paths[spec.table]) for spec in DIMENSIONS}
    paths[FACT_TABLE] = wh.stage(fact_rows(silver, dims, max_broadcast_rows), FACT_TABLE)
    wh.publish(paths)
    return paths


def star_summary(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per star table: row_count, key_max (dimensions) and revenue_total (fact)."""
    parts = []
    for spec in DIMENSIONS:
        parts.append(spark.read.parquet(paths[spec.table]).agg(
            F.lit(spec.table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.max(spec.key).cast("long").alias("key_max"),
            F.lit(None).cast("long").alias("revenue_total")))
    parts.append(spark.read.parquet(paths[FACT_TABLE]).agg(
        F.lit(FACT_TABLE).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(None).cast("long").alias("key_max"),
        F.sum("Revenue").cast("long").alias("revenue_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changes_frame(spark: SparkSession, step: StepResult,
                  tables: Iterable[str] = STAR_TABLES) -> DataFrame:
    """The per-table change counts of a load as a DataFrame."""
    rows = [(t, *step.changes[t]) for t in tables if t in step.changes]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)

