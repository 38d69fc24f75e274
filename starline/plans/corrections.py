"""Corrections of a stored star: taking a delivered batch back out, and joining misspelt models.

Both rewrite only the parts of the fact table that hold facts to correct.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.operators.merge import upsert_columns
from starline.plans.backfill import GRAIN, backfill_star, latest_members, number_batches, settle_sales, spread_sales
from starline.plans.batches import ordered_batch_ids
from starline.plans.dimensions import DIMENSIONS, MODEL
from starline.plans.facts import fact_rows
from starline.plans.silver import build_silver
from starline.plans.star_sql import LANDING_SEQ, star_ctes
from starline.schema import FACT_COLUMNS, FACT_KEYS, FACT_TABLE
from starline.session import run_root
from starline.sources.parts import buckets_of, part_number, select_parts
from starline.sources.tables import read_source
from starline.sources.warehouse import Warehouse


def _same(columns: list[str], prefix: str):
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in columns])


def _renamed(rows: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


def withdraw_batch(wh: Warehouse, bronze: DataFrame, batch_id: int) -> dict[str, str]:
    """Leave the star in ``wh`` as if one batch of ``bronze`` had never been delivered.

    Sales that only this batch carried go, and those it restated get the figures that the
    other batches leave.  Members keep their keys and take the names and dates of the other
    batches; members that only this batch carried stay as they are.  Only the sales and
    members that the batch holds are worked out anew.  Readers switch once all tables are
    written, and doing it again changes nothing.  Returns the version path of each table.
    """
    gone = bronze.filter(F.col("batch_id") == F.lit(batch_id))
    others = number_batches(bronze.filter(F.col("batch_id") != F.lit(batch_id)))
    dims = {d.name: wh.read(d.table).select(*d.columns) for d in DIMENSIONS}

    grains = _renamed(gone.select(*GRAIN).distinct(), GRAIN, "_w_")
    sales = settle_sales(others.join(broadcast_if_bounded(grains), _same(GRAIN, "_w_"), "left_semi"), GRAIN)
    restored = fact_rows(spread_sales(sales, GRAIN), dims).checkpoint()
    keys = fact_rows(build_silver(gone), dims).select(*FACT_KEYS).distinct().checkpoint()

    version = wh.location(FACT_TABLE)
    changed = [r[0] for r in keys.select(part_number(buckets_of(version))).distinct().collect()]
    stored = select_parts(version, changed)
    paths = {}
    if stored is not None:
        untouched = wh.spark.read.parquet(stored).join(
            broadcast_if_bounded(_renamed(keys, FACT_KEYS, "_w_")), _same(FACT_KEYS, "_w_"), "left_anti")
        paths[FACT_TABLE] = wh.stage_changed_parts(untouched.select(*FACT_COLUMNS).unionByName(restored), version, changed)

    for spec in DIMENSIONS:
        carried = broadcast_if_bounded(gone.select(spec.business_key).distinct())
        members = latest_members(others.join(carried, spec.business_key, "left_semi"), spec)
        corrected = upsert_columns(dims[spec.name], members, [spec.business_key], {a: a for a in spec.attributes})
        paths[spec.table] = wh.stage(corrected.select(*spec.columns), spec.table)
    wh.publish(paths)
    return {**{FACT_TABLE: version}, **paths}


def withdraw_sales_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table after the last batch but one is taken out of the star of all batches."""
    bronze = read_source(spark, data_dir, "bronze_car_sales")
    wh = Warehouse.for_run(spark, run_root(spark, "withdraw"))
    backfill_star(wh, bronze)
    withdraw_batch(wh, bronze, ordered_batch_ids(bronze)[-2:][0])
    return wh.read(FACT_TABLE).select(*FACT_COLUMNS)


_ALL_BUT_ONE = f"""SELECT * FROM ({LANDING_SEQ}) WHERE seq <> (
  SELECT greatest(count(DISTINCT batch_id) - 1, 1) FROM bronze_car_sales)"""

WITHDRAW_SALES_BATCH_SQL = f"""
WITH kept AS ({star_ctes(_ALL_BUT_ONE)}
  SELECT f.*, b.Branch_ID, d.Dealer_ID, m.Model_ID, t.Date_ID FROM factsales f
  LEFT JOIN dim_branch b USING (dim_branch_key) LEFT JOIN dim_dealer d USING (dim_dealer_key)
  LEFT JOIN dim_model m USING (dim_model_key) LEFT JOIN dim_date t USING (dim_date_key)),
b AS ({star_ctes(LANDING_SEQ)} SELECT * FROM dim_branch), d AS ({star_ctes(LANDING_SEQ)} SELECT * FROM dim_dealer),
m AS ({star_ctes(LANDING_SEQ)} SELECT * FROM dim_model), t AS ({star_ctes(LANDING_SEQ)} SELECT * FROM dim_date)
SELECT kept.Revenue, kept.Units_Sold, kept.RevPerUnit, b.dim_branch_key, d.dim_dealer_key, m.dim_model_key, t.dim_date_key
FROM kept LEFT JOIN b ON kept.Branch_ID = b.Branch_ID LEFT JOIN d ON kept.Dealer_ID = d.Dealer_ID
LEFT JOIN m ON kept.Model_ID = m.Model_ID LEFT JOIN t ON kept.Date_ID = t.Date_ID
"""


def model_aliases(models: DataFrame) -> DataFrame:
    """The key of each misspelt model ID, ``alias_key``, with that of the model it stands for, ``model_key``.

    An alias has no hyphen and equals exactly one hyphenated ID without its hyphens, A to Z
    being the same as a to z.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.replace(F.col(MODEL.business_key), F.lit("-"), F.lit("")), letters, letters.lower())
    keyed = models.select(MODEL.key, plain.alias("plain"), F.contains(MODEL.business_key, F.lit("-")).alias("hyphen"))
    meant = (keyed.filter("hyphen").groupBy("plain").agg(F.count(F.lit(1)).alias("models"), F.min(MODEL.key).alias("model_key"))
             .filter("models = 1"))
    return keyed.filter("NOT hyphen AND plain <> ''").join(meant, "plain").select(F.col(MODEL.key).alias("alias_key"), "model_key")


def merge_model_aliases(wh: Warehouse) -> str:
    """Book the facts of misspelt models under the model itself; returns the fact table's version.

    Measures, other keys and the dimensions stay as they are.
    """
    version = wh.location(FACT_TABLE)
    aliases = model_aliases(wh.read(MODEL.table)).checkpoint()
    aliases = broadcast_if_bounded(aliases)
    joined = F.col(MODEL.key) == F.col("alias_key")
    part = part_number(buckets_of(version))
    booked = wh.read(FACT_TABLE).select(*FACT_KEYS).join(aliases, joined)
    # A fact's part can follow from its model key, so both its old and its new part change.
    moved = booked.select(part.alias("part")).union(booked.withColumn(MODEL.key, F.col("model_key")).select(part))
    changed = [r[0] for r in moved.distinct().collect()]
    stored = select_parts(version, changed)
    if stored is None:
        return version
    facts = (wh.spark.read.parquet(stored).join(aliases, joined, "left")
             .withColumn(MODEL.key, F.coalesce("model_key", MODEL.key)).select(*FACT_COLUMNS))
    version = wh.stage_changed_parts(facts, version, changed)
    wh.publish({FACT_TABLE: version})
    return version


def merge_model_aliases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of all batches with the sales of misspelt models booked under the model."""
    wh = Warehouse.for_run(spark, run_root(spark, "aliases"))
    backfill_star(wh, read_source(spark, data_dir, "bronze_car_sales"))
    merge_model_aliases(wh)
    return wh.read(FACT_TABLE).select(*FACT_COLUMNS)


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MERGE_MODEL_ALIASES_SQL = star_ctes(LANDING_SEQ) + f""",
p AS (SELECT dim_model_key, Model_ID, translate(replace(Model_ID, '-', ''), '{_UPPER}', '{_LOWER}') AS plain FROM dim_model),
a AS (SELECT x.dim_model_key, min(y.dim_model_key) AS model_key FROM p x JOIN p y ON x.plain = y.plain
      WHERE x.Model_ID <> '' AND strpos(x.Model_ID, '-') = 0 AND strpos(y.Model_ID, '-') > 0 GROUP BY 1 HAVING count(*) = 1)
SELECT f.* REPLACE (coalesce(a.model_key, f.dim_model_key) AS dim_model_key) FROM factsales f LEFT JOIN a USING (dim_model_key)
"""
