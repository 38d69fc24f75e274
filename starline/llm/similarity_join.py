"""Exact Jaccard join of documents on word n-grams, answered as groups of linked documents.

The join is a prefix filter with two kinds of skipping:

* **Answers are derived from a similar set's answers.**  In every index list one
  document is the pivot.  All others are compared with it first, and those that match
  take over its group; no pair inside a group is compared again.  A few rounds with
  other pivots join groups of near copies at a few comparisons per member.
* **Index lists are skipped in blocks.**  What is left of a list is summed up as
  one block per group with its range of set sizes and its first position.  Two
  blocks whose bounds exclude a match are passed over without opening them.

Sets equal in every n-gram are one class from the start.  Every remaining pair
that could reach the threshold is compared on its whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm.components import connected_components
from starline.llm.scratch import frees_shuffles
from starline.llm.wordhash import chunks, mix, ngram_hashes, word_hashes
from starline.operators.lookup import broadcast_if_bounded
from starline.session import checkpoint_root, run_root
from starline.sources.tables import read_source

NGRAM = 5
PERCENT = 80
# Document frequencies are counted for the n-grams in this lowest share of hash
# values.  It exceeds 100 - PERCENT, so most prefixes are filled from them alone.
COUNTED_SHARE = 0.3
BROADCAST_IDS = 1_000_000
# Each round compares every index list with another pivot; what they leave is compared in full.
PIVOT_ROUNDS = 3
BLOCK_DOCUMENTS = 128
_COUNTED_BELOW = int(COUNTED_SHARE * 2**63)


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    for start, stop in chunks(column):
        words, at = word_hashes(column.slice(start, stop - start))
        for i in range(stop - start):
            yield np.unique(ngram_hashes(words[at[i] : at[i + 1]], n) >> np.uint64(1)).view(np.int64)


def _prefix_length(size: Column | int, percent: int):
    """How many of a set's n-grams, in any fixed order, must hold one that a match shares."""
    least = (size * percent + 99) // 100 if isinstance(size, int) else F.ceil(size * percent / 100)
    return size - least + 1


def _signatures(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, folds, sums, counts, kept = [], [], [], [], []
            for grams in _sets(batch.column("text"), n):
                size = len(grams)
                counted = int(np.searchsorted(grams, _COUNTED_BELOW))
                sizes.append(size)
                counts.append(counted)
                folds.append(int(np.bitwise_xor.reduce(grams)))
                sums.append(int(mix(grams.view(np.uint64)).view(np.int64).sum()))
                kept.append(grams[: max(counted, _prefix_length(size, percent))] if size else grams)
            lengths = np.array([len(x) for x in kept])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(folds, pa.int64()),
                pa.array(sums, pa.int64()), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                         pa.array(np.concatenate([*kept, np.zeros(0, np.int64)]), pa.int64())),
            ], names=["doc_id", "size", "fold", "total", "counted", "grams"])

    return run


def _shared(n: int):
    """Overlaps of pairs, read from rows sorted by block: first the block's texts, then its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sets = None, {}
        for batch in batches:
            blocks, left, right, left_size, right_size = (
                batch.column(c).to_pylist() for c in ("block", "a", "b", "size_a", "size_b"))
            pairs, shared = [], []
            for i, own in enumerate(_sets(batch.column("text"), n)):
                if blocks[i] != current:
                    current, sets = blocks[i], {}
                if right[i] is None:
                    # Rows that repeat a doc_id with another text stand beside each other.
                    known = sets.setdefault((left[i], len(own)), [])
                    if not any(np.array_equal(own, x) for x in known):
                        known.append(own)
                    continue
                pairs.append(i)
                shared.append(max(len(np.intersect1d(x, y, assume_unique=True))
                                  for x in sets[left[i], left_size[i]] for y in sets[right[i], right_size[i]]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(pairs, pa.int64())) for c in ("a", "b", "size_a", "size_b")),
                 pa.array(shared, pa.int64())], names=["a", "b", "size_a", "size_b", "shared"])

    return run


def _may_match(size_a: Column, first_a: Column, size_b: Column, first_b: Column, percent: int) -> Column:
    """Whether sets of these sizes that share nothing before these positions can reach the threshold."""
    most = F.least(size_a - first_a + 1, size_b - first_b + 1)
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (most * (100 + percent) >= (size_a + size_b) * percent))


def _ordered(left: Column, left_size: Column, right: Column, right_size: Column) -> list[Column]:
    """A pair with the smaller document first: a, b, size_a, size_b."""
    swap = left > right
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b"),
            F.when(swap, right_size).otherwise(left_size).alias("size_a"), F.when(swap, left_size).otherwise(right_size).alias("size_b")]


def _links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b, size_a, size_b) whose whole texts reach the threshold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    count = ids.count()
    # Documents are dealt into blocks.  All pairs of two blocks are compared in one place, so
    # a text moves once for each block it has partners in, not once for each partner.
    blocks = count // BLOCK_DOCUMENTS + 1
    block = F.pmod(F.xxhash64("a"), F.lit(blocks)) * blocks + F.pmod(F.xxhash64("b"), F.lit(blocks))
    pairs = pairs.withColumn("block", block)
    # Where few documents have candidates, their ids go to every executor and only their texts move.
    texts = texts.join(F.broadcast(ids) if count <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    places = pairs.select("block", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    none = F.lit(None).cast("long")
    rows = (places.join(texts, "doc_id")
            .select("block", F.col("doc_id").alias("a"), none.alias("b"), none.alias("size_a"), none.alias("size_b"), "text")
            .unionByName(pairs.select("block", "a", "b", "size_a", "size_b", F.lit(None).cast("string").alias("text"))))
    compared = (rows.repartition("block").sortWithinPartitions("block", F.col("b").asc_nulls_first())
                .mapInArrow(_shared(n), "a long, b long, size_a long, size_b long, shared long"))
    return (compared.filter(F.col("shared") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("shared")) * percent)
            .select("a", "b").distinct().checkpoint())


def _nearest_groups(links: DataFrame) -> DataFrame:
    """``(node, component)`` with the smallest document a node is linked with, or itself if smaller.

    Documents of one group are connected; connected ones may still be in different groups.
    """
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("other")),
                             F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")
    return links.select(ends).groupBy("e.node").agg(F.min("e.other").alias("component"))


@frees_shuffles
def link_documents(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per document.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their sets of word n-grams; ``component_id`` is the smallest ``doc_id``
    reachable over links.  A text of fewer than ``n`` words counts as one n-gram.
    A text that is null, empty or white space has an empty set and is linked with
    nothing.  Other columns of ``docs`` are ignored; rows without a ``doc_id`` are
    left out, and a repeated row gives a repeated result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text"))
    path = run_root(spark, "ngram-sets")
    texts.mapInArrow(_signatures(n, percent),
                     "doc_id long, size long, fold long, total long, counted long, grams array<long>").write.parquet(path)
    sets = spark.read.parquet(path)

    same = ["size", "fold", "total"]
    classes = (sets.filter("size > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id")))
    members = (sets.select("doc_id", "counted", *same).join(classes, same, "left")
               .select("doc_id", "size", "counted", F.coalesce("class_id", "doc_id").alias("class_id")).checkpoint())
    leaders = members.filter("doc_id = class_id AND size > 0").select("doc_id", "size", "counted").distinct()

    # An n-gram of a single document links nothing; only its number matters, for positions.
    frequency = (sets.select(F.explode("grams").alias("gram")).groupBy("gram")
                 .agg(F.count(F.lit(1)).alias("df")).filter("df > 1"))
    entry = F.struct((F.col("gram") >= _COUNTED_BELOW).alias("late"),
                     F.when(F.col("gram") < _COUNTED_BELOW, F.col("df")).otherwise(0).alias("df"),
                     "gram", "place")
    rare_first = (
        sets.select("doc_id", F.posexplode("grams").alias("at", "gram"))
        .select("doc_id", "gram", F.when(F.col("gram") >= _COUNTED_BELOW, F.col("at")).alias("place"))
        .join(frequency, "gram")
        .groupBy("doc_id").agg(F.sort_array(F.collect_set(entry)).alias("entries"))
        .join(leaders, "doc_id")
        .withColumn("alone", F.col("counted") - F.expr("size(filter(entries, e -> NOT e.late))"))
        .select("doc_id", "size", "alone", F.posexplode("entries").alias("rank", "e"))
        .select("doc_id", "size", F.col("e.gram").alias("gram"),
                F.when(F.col("e.late"), F.col("e.place") + 1)
                .otherwise(F.col("alone") + F.col("rank") + 1).alias("first"))
        .filter(F.col("first") <= _prefix_length(F.col("size"), percent)))
    index = rare_first.checkpoint()

    links = groups = compared = None
    for turn in range(PIVOT_ROUNDS):
        entries = index if groups is None else index.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        entries = entries.withColumn("group", F.lit(None).cast("long") if groups is None else F.coalesce("component", "doc_id"))
        chosen = F.min_by(F.struct("doc_id", "size", "first", "group"), F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id"))
        pivots = entries.groupBy("gram").agg(chosen.alias("p"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        pairs = (entries.join(pivots, "gram").filter((F.col("doc_id") != F.col("p.doc_id")) & ~F.col("group").eqNullSafe(F.col("p.group"))
                                                     if groups is not None else F.col("doc_id") != F.col("p.doc_id"))
                 .filter(_may_match(F.col("size"), F.col("first"), F.col("p.size"), F.col("p.first"), percent))
                 .select(*_ordered(F.col("doc_id"), F.col("size"), F.col("p.doc_id"), F.col("p.size"))).distinct())
        pairs = (pairs if compared is None else pairs.join(compared.select("a", "b"), ["a", "b"], "left_anti")).checkpoint()
        found = _links(pairs, texts, n, percent)
        compared = pairs if compared is None else compared.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        groups = _nearest_groups(links)

    groups = connected_components(links, "a", "b").checkpoint()
    entries = (index.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    blocks = entries.groupBy("gram", "component").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.min("first").alias("first"))
    mixed = blocks.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram")
    blocks = blocks.join(mixed, "gram").checkpoint()
    x, y = blocks.alias("x"), blocks.alias("y")
    most = F.least(F.col("x.high") - F.col("x.first") + 1, F.col("y.high") - F.col("y.first") + 1)
    open_blocks = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
                         & (F.col("x.high") * 100 >= F.col("y.low") * percent)
                         & (F.col("y.high") * 100 >= F.col("x.low") * percent)
                         & (most * (100 + percent) >= (F.col("x.low") + F.col("y.low")) * percent)
                         ).select(F.col("x.gram").alias("gram"), F.col("x.component").alias("left"),
                                  F.col("y.component").alias("right"))
    one = entries.select("gram", F.col("component").alias("left"), F.col("doc_id").alias("da"),
                         F.col("size").alias("sa"), F.col("first").alias("fa"))
    two = entries.select("gram", F.col("component").alias("right"), F.col("doc_id").alias("db"),
                         F.col("size").alias("sb"), F.col("first").alias("fb"))
    rest = (open_blocks.join(one, ["gram", "left"])
            .join(two, ["gram", "right"])
            .filter(_may_match(F.col("sa"), F.col("fa"), F.col("sb"), F.col("fb"), percent))
            .select(*_ordered(F.col("da"), F.col("sa"), F.col("db"), F.col("sb")))
            .distinct().join(compared.select("a", "b"), ["a", "b"], "left_anti"))
    # The components so far stand for the links that made them.
    links = groups.toDF("a", "b").unionByName(_links(rest.checkpoint(), texts, n, percent))
    groups = connected_components(links, "a", "b")
    return (members.join(groups, F.col("class_id") == F.col("node"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "class_id").alias("component_id")))


def link_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    return link_documents(read_source(spark, data_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat or nearly repeat one with a smaller ``doc_id``.

    Of rows with the same ``doc_id``, null included, and the same text one stays.  Rows
    without a ``doc_id`` are compared in no other way.
    """
    others = F.min(F.col("component_id") < F.col("doc_id")).alias("others")
    gone = link_documents(docs.filter("doc_id IS NOT NULL")).groupBy("doc_id").agg(others).filter("others").select("doc_id").checkpoint()
    kept = docs.join(broadcast_if_bounded(gone), "doc_id", "left_anti").select(*docs.columns)
    repeated = (docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("_id").checkpoint())
    if repeated.isEmpty():
        return kept
    same, repeated = F.col("doc_id").eqNullSafe(F.col("_id")), broadcast_if_bounded(repeated)
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
