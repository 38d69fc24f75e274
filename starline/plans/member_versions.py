"""Branches and dealers with every name they have had and when each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.plans.backfill import batch_order
from starline.plans.dimensions import BRANCH, DEALER, DimensionSpec
from starline.plans.star_sql import LANDING_SEQ
from starline.session import run_root
from starline.sources.tables import read_source
from starline.sources.warehouse import Warehouse

TABLE = "dim_member_versions"


def member_versions(bronze: DataFrame, order: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per run of batches in which a member keeps its name.

    A batch's name for a member is that of its row with the latest ``ingested_at`` (ties:
    the greatest name, NULL lowest).  A version begins with the first batch that carries a
    member or another name than the batch before, NULL being a name like any other, so a
    name that returns begins a new version.  It is valid from when its first batch landed
    until the next version.  ``order`` is the :func:`batch_order` of ``bronze``.
    """
    name = spec.attributes[0]
    # Sales are summed up to one row per batch, member and name before any sort.
    named = (bronze.filter(F.col(spec.business_key).isNotNull())
             .groupBy("batch_id", F.col(spec.business_key).alias("business_key"), F.col(name).alias("name")).agg(F.max("ingested_at").alias("at"))
             .groupBy("batch_id", "business_key").agg(F.max(F.struct("at", "name")).alias("latest")))
    landed = order.select(F.col("batch_id").alias("_batch"), "landed_at", "seq")
    runs = named.join(broadcast_if_bounded(landed), F.col("batch_id").eqNullSafe(F.col("_batch")))
    by = Window.partitionBy("business_key").orderBy("seq")
    name = F.col("latest.name")
    starts = runs.select("business_key", "seq", "landed_at", name.alias("name"), (F.lag("seq").over(by).isNull()
                         | ~F.lag(name).over(by).eqNullSafe(name)).alias("starts")).filter("starts")
    return starts.select(F.lit(spec.name).alias("dimension"), "business_key", F.row_number().over(by).alias("version"), "name",
                         F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by).alias("valid_to"))


def load_member_versions(wh: Warehouse, bronze: DataFrame) -> DataFrame:
    """Replace the table of all branch and dealer versions with those of ``bronze`` and return it."""
    order = batch_order(bronze)
    both = member_versions(bronze, order, BRANCH).unionByName(member_versions(bronze, order, DEALER))
    wh.replace(both, TABLE)
    return wh.read(TABLE)


def load_member_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name of each branch and dealer with the time it was valid."""
    wh = Warehouse.for_run(spark, run_root(spark, "versions"))
    return load_member_versions(wh, read_source(spark, data_dir, "bronze_car_sales"))


def _versions_sql(dimension: str, key: str, name: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, {key} AS business_key, CAST(row_number() OVER w AS INTEGER) AS version, name,
       landed AS valid_from, lead(landed) OVER w AS valid_to
FROM (SELECT *, lag(seq) OVER (PARTITION BY {key} ORDER BY seq) IS NULL
             OR lag(name) OVER (PARTITION BY {key} ORDER BY seq) IS DISTINCT FROM name AS starts
      FROM (SELECT {key}, seq, arg_max_null({name}, (ingested_at, {name} IS NOT NULL, coalesce({name}, ''))) AS name
            FROM r WHERE {key} IS NOT NULL GROUP BY ALL) JOIN l USING (seq))
WHERE starts WINDOW w AS (PARTITION BY {key} ORDER BY seq)"""


LOAD_MEMBER_VERSIONS_SQL = f"""WITH r AS ({LANDING_SEQ}),
l AS (SELECT seq, min(ingested_at) AS landed FROM r GROUP BY seq)
{_versions_sql("branch", "Branch_ID", "BranchName")} UNION ALL {_versions_sql("dealer", "Dealer_ID", "DealerName")}
"""
