"""Bring a star that has fallen behind up to date with one load.

Each batch loaded by itself costs a merge of all five tables.  Waiting batches can be
folded together first: of several that restate a sale the last one counts, and a member
is new in the first that carries it.  One merge of the outcome leaves the same tables as
loading the batches one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.operators.merge import ConflictingMatchError, upsert_scd1
from starline.plans.backfill import keyed_sales, latest_members, number_batches, settle_sales, spread_sales
from starline.plans.batches import ordered_batch_ids
from starline.plans.dimensions import DIMENSIONS
from starline.plans.history import CommitLog
from starline.plans.star import STAR_TABLES, merge_facts, read_version
from starline.plans.star_sql import REPLAY_SALES_BATCHES_SQL
from starline.schema import FACT_COLUMNS, FACT_KEYS, FACT_SCHEMA, FACT_TABLE
from starline.session import run_root
from starline.sources.tables import read_source
from starline.sources.warehouse import Warehouse


def catch_up_star(wh: Warehouse, bronze: DataFrame) -> list[int]:
    """Load all batches of ``bronze`` that the star's commit log doesn't have yet; returns their ids.

    The load starts from the versions in the log, none if there is no log.  Readers switch
    to the new tables once all five are written, and the log then records every batch.
    Raises :class:`ConflictingMatchError`, with no table changed, where loading the batches
    one by one would.  Nothing happens when no batch is waiting.
    """
    log = CommitLog(wh)
    versions: dict[str, str | None] = dict.fromkeys(STAR_TABLES)
    tables_of: dict[tuple[int, int], set[str]] = {}
    for step, batch_id, table, path in log.entries():
        versions[table] = path
        tables_of.setdefault((step, batch_id), set()).add(table)
    unfinished = [batch for (_, batch), tables in tables_of.items() if len(tables) < len(STAR_TABLES)]
    if unfinished:
        raise RuntimeError(f"finish the stopped load of batch {unfinished[0]} first")
    loaded = {batch for _, batch in tables_of}
    waiting = [b for b in ordered_batch_ids(bronze) if b is not None and b not in loaded]
    if not waiting:
        return []

    rows = number_batches(bronze.filter(F.col("batch_id").isin(waiting)))
    paths, dims = {}, {}
    for spec in DIMENSIONS:
        merged = upsert_scd1(read_version(wh, versions[spec.table], spec.schema), latest_members(rows, spec), spec.business_key,
                             spec.key, spec.attributes, first_by=["_first"])
        paths[spec.table] = wh.stage(merged.table.select(*spec.columns), spec.table)
        dims[spec.name] = wh.spark.read.parquet(paths[spec.table])

    sales = settle_sales(keyed_sales(rows, dims), FACT_KEYS)
    current = versions[FACT_TABLE]
    # A batch may only bring new sales with several figures.  Where later batches settled
    # on one of them, the merge below can't see that any more.
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in FACT_KEYS]
    marked = sales.filter("_settled").select(*[F.col(k).alias(f"_{k}") for k in FACT_KEYS])
    stored = read_version(wh, current, FACT_SCHEMA)
    conflict = stored.join(broadcast_if_bounded(marked), same, "left_semi").first()
    if conflict is not None:
        raise ConflictingMatchError(f"rows of one batch with different measures match existing fact {tuple(conflict)}")

    source = spread_sales(sales, FACT_KEYS)
    merged, changed = merge_facts(wh, current, source)
    paths[FACT_TABLE] = wh.stage_changed_parts(merged.table, current, changed) if current else wh.stage(merged.table, FACT_TABLE)
    wh.publish(paths)
    first = max((step for step, _ in tables_of), default=-1) + 1
    log.record_steps(enumerate(waiting, first), paths)
    return waiting


def catch_up_star_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of a star that had the first half of all batches and took in the others at once."""
    wh = Warehouse.for_run(spark, run_root(spark, "catch-up"))
    bronze = read_source(spark, data_dir, "bronze_car_sales")
    batches = ordered_batch_ids(bronze)
    catch_up_star(wh, bronze.filter(F.col("batch_id").isin(batches[: len(batches) // 2])))
    catch_up_star(wh, bronze)
    return wh.read(FACT_TABLE).select(*FACT_COLUMNS)


CATCH_UP_STAR_LOAD_SQL = REPLAY_SALES_BATCHES_SQL
