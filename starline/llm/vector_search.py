"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut in two halves, each half is quantised with a codebook of its own, and
a pair of codes is a cell.  With K centroids a half there are K * K cells, far finer
than one codebook of that size could give.  An inner product is the sum of those of the
halves, so a query visits cells in order of the summed products of its halves with the
centroids, taken from a heap, until the cells hold enough vectors; those are ranked by
their exact products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.wordhash import mix
from starline.session import checkpoint_root
from starline.sources.tables import read_source

NEIGHBOURS = 20
# Share of all vectors that a query ranks exactly.  Directions without any clusters need
# this much for nine tenths of the true neighbours; clustered ones need far less.
SHARE = 0.42
FIT_ROWS = 20_000
CENTROIDS = 128
SHELF_ROWS = 4096
QUERY_BLOCK_ROWS = 2048


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` as doubles, without vectors that are null, empty, zero or hold a null or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def _codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's method, begun at evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        count = np.bincount(near, minlength=len(centres))
        for j in range(points.shape[1]):
            total = np.bincount(near, points[:, j], len(centres))
            centres[:, j] = np.where(count > 0, total / np.maximum(count, 1), centres[:, j])
    return centres


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return vectors[:, : vectors.shape[1] // 2], vectors[:, vectors.shape[1] // 2 :]


def visit_cells(products: tuple[np.ndarray, np.ndarray], counts: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of summed product until they hold ``wanted`` vectors; products: of a query's halves with the centroids."""
    first, second = (np.argsort(-p, kind="stable") for p in products)
    a, b = products[0][first], products[1][second]
    heap, cells, held = [(-(a[0] + b[0]), 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(first[i]) * len(b) + int(second[j])
        if counts[cell]:
            cells.append(cell)
            held += int(counts[cell])
        # Each pair is reached once: down its column from the top row, and along the top row.
        if j + 1 < len(b):
            heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(books: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = [(half @ book.T - (book**2).sum(axis=1) / 2).argmax(axis=1)
                         for half, book in zip(_halves(_matrix(batch.column("embedding"))), books)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"),
                                                  pa.array(codes[0] * len(books[1]) + codes[1], pa.int32())],
                                                 names=["vec_id", "embedding", "cell"])

    return run


def _shelve(before: np.ndarray, counts: np.ndarray):
    """Cells stand on shelves in order; a large cell is spread over several by its vectors' ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell = batch.column("cell").to_numpy(zero_copy_only=False)
                place = mix(batch.column("vec_id").to_numpy(zero_copy_only=False).view(np.uint64)) % counts[cell].astype(np.uint64)
                shelf = (before[cell] + place.astype(np.int64)) // SHELF_ROWS
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shelf.astype(np.int32))], names=[*batch.schema.names, "shelf"])

    return run


def _route(books: tuple[np.ndarray, np.ndarray], before: np.ndarray, counts: np.ndarray, wanted: int):
    """Each query's shelves, and the summed product of the last cell it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                shelves, least = [], []
                for a, b in zip(*(half @ book.T for half, book in zip(_halves(_matrix(batch.column("embedding"))), books))):
                    cells = np.array(visit_cells((a, b), counts, wanted))
                    least.append(a[cells[-1] // len(b)] + b[cells[-1] % len(b)])
                    first, last = before[cells] // SHELF_ROWS, (before[cells] + counts[cells] - 1) // SHELF_ROWS
                    large = [np.arange(x, y + 1) for x, y in zip(first[last > first], last[last > first])]
                    shelves.append(np.unique(np.concatenate([first, *large])))
                yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("embedding"), pa.array(least, pa.float64()),
                                                  pa.array(shelves, pa.list_(pa.int32()))], names=["query", "embedding", "least", "shelves"])

    return run


def _rank(books: tuple[np.ndarray, np.ndarray], keep: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})]
        if not len(queries) or not len(vectors):
            return found[0]
        v, ids = np.stack(vectors["embedding"]), vectors["vec_id"].to_numpy()
        first, second = np.divmod(vectors["cell"].to_numpy(), len(books[1]))
        products = zip(*(half @ book.T for half, book in zip(_halves(np.stack(queries["embedding"])), books)))
        for query, q, least, (a, b) in zip(queries["query"], queries["embedding"], queries["least"], products):
            some = np.flatnonzero(a[first] + b[second] >= least - 1e-9 * np.abs(least))
            near = v[some] @ q
            if len(near) > keep:
                bound = np.partition(near, -keep)[-keep]
                some = some[near >= bound - 1e-9 * np.abs(near).max()]
            # Summed row by row, so that equal vectors get equal scores wherever they stand.
            exact = (v[some] * q).sum(axis=1)
            best = np.lexsort((ids[some], -exact))[:keep]
            found.append(pd.DataFrame({"query": query, "vec_id": ids[some][best], "score": exact[best]}))
        return pd.concat(found)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, share: float = SHARE,
            centroids: int = CENTROIDS, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query but itself.

    Both tables have ``vec_id`` and ``embedding``; the largest inner product is nearest
    and equal ones are ranked by ``vec_id``.  The codebooks are fitted on at most about
    ``fit_rows`` vectors, those with the lowest hashes; every vector is indexed.  A query
    ranks at least the ``share`` of all vectors.  Vectors that are
    null, zero or hold null or non-finite components take no part.  Only vectors of one
    length have an inner product, so each length has an index of its own.  Repeated rows
    count once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    table, asked = usable_vectors(vectors), usable_vectors(queries)
    length = F.size("embedding")
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size, rows in sorted(table.groupBy(length).count().collect()):
        found = found.unionByName(_nearest_of_length(table.filter(length == size), asked.filter(length == size), rows, k, share, centroids, fit_rows))
    return found


def _nearest_of_length(table: DataFrame, asked: DataFrame, rows: int, k: int, share: float, centroids: int, fit_rows: int) -> DataFrame:
    spark = table.sparkSession
    # Of equal vectors only the k + 1 smallest ids can be among any query's k nearest.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    table = (table.distinct().withColumn("copy", F.row_number().over(order)).filter(F.col("copy") <= k + 1)
             .drop("copy").checkpoint())
    sampled = min(1.0, fit_rows / rows)
    sample = table.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(sampled * (1 << 30))).orderBy("vec_id").limit(2 * fit_rows)
    points = np.array([r[0] for r in sample.select("embedding").collect()] or [table.select("embedding").first()[0]])
    books = tuple(_codebook(half, centroids) for half in _halves(points))

    placed = table.mapInArrow(_place(books), "vec_id long, embedding array<double>, cell int").checkpoint()
    counts = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        counts[cell] = n
    before = np.cumsum(counts) - counts
    shelved = placed.mapInArrow(_shelve(before, counts), "vec_id long, embedding array<double>, cell int, shelf int")
    # Equal query vectors are searched for once.
    asked = asked.distinct()
    classes = asked.groupBy("embedding").agg(F.min("vec_id").alias("query")).checkpoint()
    blocks = max(1, -(-classes.count() // QUERY_BLOCK_ROWS))
    # Few bytes but much work: without a number these rows would end up in one task.
    tasks = max(blocks, spark.sparkContext.defaultParallelism)
    routed = classes.select("query", "embedding").repartition(tasks, "query").mapInArrow(
        _route(books, before, counts, max(k + 1, int(np.ceil(share * counts.sum())))),
        "query long, embedding array<double>, least double, shelves array<int>")
    visits = routed.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("shelf", F.explode("shelves")).drop("shelves")
    copies = shelved.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (visits.groupBy("shelf", "block").cogroup(copies.groupBy("shelf", "block"))
             .applyInPandas(_rank(books, k + 1), "query long, vec_id long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    own = asked.join(classes, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    last = Window.partitionBy("query_id").orderBy("place")
    return (own.join(found, "query").filter("query_id != vec_id").withColumn("rank", F.row_number().over(last))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, against all vectors."""
    vectors = read_source(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
