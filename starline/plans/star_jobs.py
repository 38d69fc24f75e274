"""Star jobs over a data folder: initial loads, upserts of the newest batch,
load histories and checks of the result.

Each job reads ``bronze_car_sales`` of the data folder, keeps its tables in a
new folder under the session's checkpoint directory and returns the table or
summary it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.keys import assign_dense_keys
from starline.operators.merge import upsert_columns
from starline.plans.batches import split_newest
from starline.plans.dimensions import DIMENSION_BY_NAME, DIMENSIONS, DimensionSpec, build_dimension, upsert_dimension
from starline.plans.history import replay_history
from starline.plans.silver import build_silver
from starline.plans.star import (
    changes_frame,
    current_versions,
    load_star,
    load_star_initial,
    star_summary,
)
from starline.schema import FACT_COLUMNS, FACT_TABLE
from starline.session import run_root
from starline.sources.tables import read_source
from starline.sources.warehouse import Warehouse


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "bronze_car_sales")


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse.for_run(spark, run_root(spark, label))


def initial_star(spark: SparkSession, data_dir: str, label: str = "star") -> Warehouse:
    """A warehouse holding the initial load of every bronze row."""
    wh = _warehouse(spark, label)
    load_star_initial(wh, _bronze(spark, data_dir))
    return wh


# -- initial loads ---------------------------------------------------------

def _load_dimension_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = DIMENSION_BY_NAME[name]
    wh = _warehouse(spark, spec.table)
    wh.ensure_namespaces()
    silver = build_silver(_bronze(spark, data_dir))
    wh.replace(build_dimension(silver, spec), spec.table)
    return wh.read(spec.table).select(*spec.columns)


def load_dim_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch dimension from all sales, written as table ``dim_branch``."""
    return _load_dimension_query(spark, data_dir, "branch")


def load_dim_dealer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer dimension from all sales, written as table ``dim_dealer``."""
    return _load_dimension_query(spark, data_dir, "dealer")


def load_dim_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model dimension from all sales, written as table ``dim_model``."""
    return _load_dimension_query(spark, data_dir, "model")


def load_dim_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension from all sales, written as table ``dim_date``."""
    return _load_dimension_query(spark, data_dir, "date")


def load_fact_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of all sales, keys looked up in the four dimensions as written."""
    wh = initial_star(spark, data_dir, "fact")
    return wh.read(FACT_TABLE).select(*FACT_COLUMNS)


def load_star_initial_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of silver and all five gold tables; one summary row per table."""
    wh = _warehouse(spark, "initial")
    paths = load_star_initial(wh, _bronze(spark, data_dir))
    return star_summary(spark, paths)


# -- the newest batch against the star of the earlier ones -----------------

def _star_before_newest(spark: SparkSession, data_dir: str, label: str):
    earlier, newest, _ = split_newest(_bronze(spark, data_dir))
    wh = _warehouse(spark, label)
    load_star_initial(wh, earlier)
    return wh, newest


def apply_newest_batch(spark: SparkSession, data_dir: str, label: str = "apply"):
    """Initial star over the earlier batches, then the newest batch applied incrementally."""
    wh, newest = _star_before_newest(spark, data_dir, label)
    step = load_star(wh, newest, incremental=True)
    return wh, step


def _upsert_dimension_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = DIMENSION_BY_NAME[name]
    earlier, newest, _ = split_newest(_bronze(spark, data_dir))
    wh = _warehouse(spark, f"upsert-{spec.table}")
    return upsert_one_dimension(wh, spec, earlier, newest)


def upsert_one_dimension(wh: Warehouse, spec: DimensionSpec, earlier: DataFrame, newest: DataFrame) -> DataFrame:
    """Build one dimension from ``earlier`` and apply ``newest`` to it; no other table is read or written."""
    wh.replace(build_dimension(build_silver(earlier), spec), spec.table)
    stored = wh.read(spec.table)
    wh.replace(upsert_dimension(stored, build_silver(newest), spec).table, spec.table)
    return wh.read(spec.table).select(*spec.columns)


def upsert_dim_branch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch dimension after the newest batch's type-1 upsert."""
    return _upsert_dimension_query(spark, data_dir, "branch")


def upsert_dim_dealer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer dimension after the newest batch's type-1 upsert."""
    return _upsert_dimension_query(spark, data_dir, "dealer")


def upsert_dim_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model dimension after the newest batch adds its new models."""
    return _upsert_dimension_query(spark, data_dir, "model")


def upsert_dim_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension after the newest batch restates and adds dates."""
    return _upsert_dimension_query(spark, data_dir, "date")


def upsert_fact_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table after merging the newest batch on the four surrogate keys."""
    wh, _ = apply_newest_batch(spark, data_dir, "upsert-fact")
    return wh.read(FACT_TABLE).select(*FACT_COLUMNS)


def apply_sales_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, updated and inserted rows per table when the newest batch is applied."""
    _, step = apply_newest_batch(spark, data_dir, "apply")
    return changes_frame(spark, step)


def rebuild_star_from_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """With the incremental flag off, all five tables are rebuilt from the newest batch."""
    wh, newest = _star_before_newest(spark, data_dir, "rebuild")
    step = load_star(wh, newest, incremental=False)
    return star_summary(spark, step.paths)


def new_members_preview(earlier: DataFrame, newest: DataFrame) -> DataFrame:
    """Members the newest batch would add to each dimension and the keys they would get.

    Keys continue from the count of distinct members in the earlier batches, which
    is the largest key of a star loaded from them.
    """
    parts = []
    for spec in DIMENSIONS:
        bk = spec.business_key
        seen = earlier.filter(F.col(bk).isNotNull()).select(bk).distinct()
        fresh = (newest.filter(F.col(bk).isNotNull()).select(bk).distinct()
                 .join(seen, bk, "left_anti"))
        base = seen.count()
        keyed = assign_dense_keys(fresh, [bk], "new_key", base=base)
        parts.append(keyed.select(F.lit(spec.name).alias("dimension"),
                                  F.col(bk).alias("business_key"), "new_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_members_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    earlier, newest, _ = split_newest(_bronze(spark, data_dir))
    return new_members_preview(earlier, newest)


# -- load histories ----------------------------------------------------------

def replay_sales_batches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table after every bronze batch is applied in landing order."""
    wh = _warehouse(spark, "replay")
    replay_history(wh, _bronze(spark, data_dir))
    return wh.read(FACT_TABLE).select(*FACT_COLUMNS)


def add_product_names(wh: Warehouse, bronze: DataFrame) -> DataFrame:
    """Give the stored model dimension a ``Product_Name`` and return it.

    A model's name is the one on its row with the latest ``ingested_at`` (ties: the
    greatest name, NULL lowest).  Keys, categories and the other tables stay as they
    are, and a second run changes nothing.
    """
    spec = DIMENSION_BY_NAME["model"]
    known = wh.read(spec.table).select(*spec.columns).withColumn("Product_Name", F.lit(None).cast("string"))
    at_time = bronze.groupBy("Model_ID", "ingested_at").agg(F.max("Product_Name").alias("name"))
    names = at_time.groupBy("Model_ID").agg(F.max_by("name", "ingested_at").alias("name"))
    wh.replace(upsert_columns(known, names.join(known.select("Model_ID"), "Model_ID", "left_semi"),
                              ["Model_ID"], {"Product_Name": "name"}), spec.table)
    return wh.spark.read.parquet(wh.location(spec.table))


def add_product_to_dim_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model dimension of a full load history with each model's current product name."""
    wh = _warehouse(spark, "product-names")
    replay_history(wh, _bronze(spark, data_dir))
    return add_product_names(wh, _bronze(spark, data_dir))


def resume_star_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A resumable history load: it records committed tables per batch and, run
    again over the same folder, continues from the first batch not fully applied."""
    wh = _warehouse(spark, "resume")
    replay_history(wh, _bronze(spark, data_dir), resume=True)
    return wh.read(FACT_TABLE).select(*FACT_COLUMNS)


def star_key_audit(spark: SparkSession, wh: Warehouse, bronze: DataFrame) -> DataFrame:
    """Per dimension: members, distinct keys, key range and business keys ever seen."""
    versions = current_versions(wh)
    seen = bronze.agg(*[F.count_distinct(d.business_key).alias(d.name) for d in DIMENSIONS]).first()
    parts = []
    for spec in DIMENSIONS:
        dim = spark.read.parquet(versions[spec.table])
        parts.append(dim.agg(
            F.lit(spec.name).alias("dimension"),
            F.count(F.lit(1)).alias("members"),
            F.count_distinct(spec.key).alias("distinct_keys"),
            F.min(spec.key).cast("long").alias("min_key"),
            F.max(spec.key).cast("long").alias("max_key"),
            F.lit(seen[spec.name]).cast("long").alias("business_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_key_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key audit of the dimensions a full incremental history leaves."""
    wh = _warehouse(spark, "audit")
    bronze = _bronze(spark, data_dir)
    replay_history(wh, bronze)
    return star_key_audit(spark, wh, bronze)
