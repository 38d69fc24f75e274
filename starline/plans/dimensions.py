"""The four dimensions: how each derives its members and keeps them current.

One :class:`DimensionSpec` per dimension replaces four near-identical load
scripts.  Members come from grouped aggregates (partial aggregation happens
before the shuffle, so a business key carrying a large share of the rows costs
one row per map task, not one hot reducer).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starline.functions import day_of_week, model_category, sale_date
from starline.operators.keys import assign_dense_keys
from starline.operators.lookup import DEFAULT_BROADCAST_ROWS
from starline.operators.merge import MergeResult, upsert_scd1


def latest_name_members(business_key: str, name: str) -> Callable[..., DataFrame]:
    """One row per non-NULL business key, named by its row with the latest
    ``ingested_at``; among rows tied on that time the greatest name, NULL lowest.

    All rows of one name become a single row by hash aggregation; only these are sorted."""
    def members(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return (rows.filter(F.col(business_key).isNotNull())
                .groupBy(*by, business_key, name).agg(F.max("ingested_at").alias("ingested_at"))
                .groupBy(*by, business_key)
                .agg(F.max(F.struct("ingested_at", name)).alias("_latest"))
                .select(*by, business_key, F.col(f"_latest.{name}").alias(name)))
    return members


def model_members(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL model ID with the category derived from it."""
    return (rows.filter(F.col("Model_ID").isNotNull()).select(*by, "Model_ID").distinct()
            .select(*by, "Model_ID", model_category("Model_ID").alias("model_category")))


def date_members(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL date ID with its earliest real calendar date and weekday.

    The ID is opaque: only Year, Month and Day of its rows are read.
    """
    return (rows.filter(F.col("Date_ID").isNotNull())
            .groupBy(*by, "Date_ID")
            .agg(F.min(sale_date("Year", "Month", "Day")).alias("full_date"))
            .select(*by, "Date_ID", "full_date", day_of_week("full_date").alias("day_of_week")))


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's table and columns, and how ``members`` finds its members in rows.

    Given the names of more columns, ``members`` does so for each of their values apart.
    """

    name: str
    table: str
    business_key: str
    key: str
    attributes: tuple[str, ...]
    members: Callable[..., DataFrame]
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [self.key, self.business_key, *self.attributes]


def _schema(key: str, bk: str, attrs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(key, T.LongType()), T.StructField(bk, T.StringType())]
                        + [T.StructField(a, t) for a, t in attrs])


BRANCH = DimensionSpec("branch", "dim_branch", "Branch_ID", "dim_branch_key", ("BranchName",),
                       latest_name_members("Branch_ID", "BranchName"),
                       _schema("dim_branch_key", "Branch_ID", [("BranchName", T.StringType())]))
DEALER = DimensionSpec("dealer", "dim_dealer", "Dealer_ID", "dim_dealer_key", ("DealerName",),
                       latest_name_members("Dealer_ID", "DealerName"),
                       _schema("dim_dealer_key", "Dealer_ID", [("DealerName", T.StringType())]))
MODEL = DimensionSpec("model", "dim_model", "Model_ID", "dim_model_key", ("model_category",),
                      model_members,
                      _schema("dim_model_key", "Model_ID", [("model_category", T.StringType())]))
DATE = DimensionSpec("date", "dim_date", "Date_ID", "dim_date_key", ("full_date", "day_of_week"),
                     date_members,
                     _schema("dim_date_key", "Date_ID", [("full_date", T.DateType()),
                                                         ("day_of_week", T.IntegerType())]))

DIMENSIONS = (BRANCH, DEALER, MODEL, DATE)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}


def build_dimension(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Initial load: every member of ``rows`` with keys 1…n in business-key order."""
    keyed = assign_dense_keys(spec.members(rows), [spec.business_key], spec.key, base=0)
    return keyed.select(*spec.columns)


def upsert_dimension(target: DataFrame, rows: DataFrame, spec: DimensionSpec,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                     max_members: int | None = None) -> MergeResult:
    """Incremental load: apply the members of batch ``rows`` to ``target`` as a type-1 upsert."""
    result = upsert_scd1(target.select(*spec.columns), spec.members(rows), spec.business_key,
                         spec.key, spec.attributes, max_broadcast_rows, max_source_rows=max_members)
    result.table = result.table.select(*spec.columns)
    return result
