"""Shards of a corpus by rendezvous hashing.

Every shard draws a number for a record from the record's key and the shard's own
number, and the record goes to the shard with the best draw, heavier shards drawing
better ones.  The draws of two shards don't depend on a third one, so a new shard
takes records only into itself and a removed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.session import checkpoint_root
from starline.sources.tables import read_source

SHARDS = 8
_STEPS = float(1 << 53)


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key, among shards with these weights; a null key has a place like any other.

    A shard's share of the keys is its weight over the sum of all weights.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in sorted(weights.items())])

    def draw(shard: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, shard["id"]), 11) + F.lit(0.5)) / F.lit(_STEPS)
        return F.struct((-F.ln(even) / shard["weight"]).alias("wait"), shard["id"].alias("id"))

    return F.array_min(F.transform(shards, draw))["id"]


def number_within(rows: DataFrame, group: str, slot: str) -> DataFrame:
    """``rows`` with ``slot``, which numbers the rows of each ``group`` from 0 without gaps.

    Rows are numbered in the order in which they are read.  Each part of the input counts
    its own rows of a group, and the counts of the parts before it are added, so a group
    of any size is spread over all tasks.  ``rows`` is stored once to fix its parts.
    """
    checkpoint_root(rows.sparkSession)
    fixed = rows.checkpoint()
    parts = fixed.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"))
               .select(F.col("_part").alias("_from"), F.col(group).alias("_group"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("_part", group).orderBy("_row")) - 1
    return (parts.withColumn("_place", place)
            .join(offsets, (F.col("_part") == F.col("_from")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*fixed.columns, (F.col("_place") + F.col("_offset")).cast("long").alias(slot)))


def write_shards(docs: DataFrame, path: str, key: str, weights: Mapping[int, float], files: int = 1) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder ``shard=<number>`` with up to ``files`` files per shard."""
    sharded = docs.withColumn("shard", shard_of(F.col(key), weights))
    dealt = sharded.repartition(len(weights) * files, "shard", F.pmod(F.monotonically_increasing_id(), F.lit(files)))
    dealt.write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its place in ``shards`` equal shards, and in one shard more.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum, those of an
    empty text if it is null.  Only ``doc_id`` and the number of shards decide on ``shard``,
    so repeated rows share one; ``slot`` tells them apart.  Other columns are ignored.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    even = {i: 1.0 for i in range(shards)}
    slim = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                       F.lit("key").alias("law"), shard_of(F.col("doc_id"), even).alias("shard"),
                       shard_of(F.col("doc_id"), even | {shards: 1.0}).alias("grown_shard"))
    return number_within(slim, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    return shard_documents(read_source(spark, data_dir, "documents"))
