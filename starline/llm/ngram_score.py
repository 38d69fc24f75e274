"""Language-model scores of documents by stupid backoff over word n-grams.

The score of a word is the count of the n-gram that ends in it over the count of that
n-gram without it.  If the n-gram was never seen, a fixed share of the score with one
word less before it counts.  The texts scored are the texts counted, so every n-gram
was seen, and a word backs off only where its text has too few words before it.  The
logs of all words then add up to the logs of the two longest orders' counts: each
longest n-gram's, less those of the n-grams before a word.  Shorter orders matter for
texts that are shorter still.

Every order's counts are dealt out by hash, each share with the places of its n-grams in
pieces of the corpus.  A share answers each piece with one row for all its texts, so the
rows don't multiply with texts and shares.  The shares are taken up in parts, so that only
one part of them exists at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm.scratch import frees_shuffles
from starline.llm.wordhash import chunks, mix, ngram_hashes, word_hashes
from starline.session import checkpoint_root
from starline.sources.tables import read_source

BACKOFF = 0.4
ORDER = 3
PARTS = 2
_SHARE_GRAMS = 1_000_000
_MOST_TEXTS = 1 << 16
_PIECE = "piece long, rows int, doc_id array<long>, text_hash array<long>, doc binary"
_SHARE = "share long, piece long, rows int, doc_id array<long>, text_hash array<long>, gram binary, doc binary, n binary, weight binary"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunks(batch.column("text")):
            piece = batch.slice(start, stop - start)
            n = np.diff(word_hashes(piece.column("text"))[1])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("text_hash"), pa.array(n, pa.int64())],
                                             names=["doc_id", "text_hash", "n_words"])


def _weighted(words: np.ndarray, at: np.ndarray, size: int, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of one size, the text of each, and how often the log of its count enters the text's score."""
    length = np.diff(at)
    doc = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(words)) - at[doc]
    inside = np.flatnonzero(place + size <= length[doc])
    if not len(inside):
        return words[:0], doc[:0], doc[:0]
    doc, place = doc[inside], place[inside]
    if size == order:
        weight = np.ones(len(doc), dtype=np.int64)
    elif size == order - 1:
        weight = (place == 0).astype(np.int64) - (place + size < length[doc])
    else:
        weight = (length[doc] == size).astype(np.int64)
    return ngram_hashes(words, size)[inside], doc, weight


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of limited size, with few enough texts to number them in 16 bits."""
    for batch in batches:
        for first in range(0, len(batch), _MOST_TEXTS):
            some = batch.slice(first, _MOST_TEXTS)
            for start, stop in chunks(some.column("text")):
                yield some.slice(start, stop - start)


def _deal(order: int, part: int, parts: int, shares: int):
    """The n-grams of one part, a row for each share and piece.

    The first row of a piece has the keys of its texts, and all have the number of its rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, piece in enumerate(_pieces(batches)):
            ids, hashes = (piece.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_hash"))
            words, at = word_hashes(piece.column("text"))
            found = []
            for size in range(1, order + 1):
                gram, doc, weight = _weighted(words, at, size, order)
                mine = np.flatnonzero(gram % np.uint64(parts) == part)
                gram, doc, weight = gram[mine], doc[mine], weight[mine]
                if size < order - 1:
                    doc = np.where(weight == 0, 0, doc)  # only counted, for whichever text
                _, first, same = np.unique(gram + mix(doc), return_index=True, return_inverse=True)
                found.append((gram[first], doc[first], np.bincount(same, minlength=len(first)),
                              np.bincount(same, weight, minlength=len(first)), np.full(len(first), size)))
            gram, doc, n, weight, size = (np.concatenate(x) for x in zip(*found))
            if not len(gram):
                continue
            share = (gram // np.uint64(parts) % np.uint64(shares)).astype(np.int64)
            by = np.lexsort((doc, size, share))  # n-grams of one size mostly have the same weight, which packs well
            gram, share = gram[by], share[by]
            doc, n, weight = doc[by].astype(np.uint16), n[by].astype(np.int32), weight[by].astype(np.int32)
            cuts = np.flatnonzero(np.diff(share, prepend=-1, append=-1))
            # If a lost task runs again on rows in another order, its pieces must not pass for the old ones.
            key = int.from_bytes(blake2b(ids.tobytes() + hashes.tobytes() + b"%d %d" % (task, number), digest_size=8).digest(), signed=True)
            some = len(cuts) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(share[cuts[:-1]]), pa.array(np.full(some, key)), pa.array(np.full(some, some, np.int32)),
                *[pa.array([x] + [None] * (some - 1), pa.list_(pa.int64())) for x in (ids, hashes)],
                *[_packed(x, cuts) for x in (gram, doc, n, weight)],
            ], names=["share", "piece", "rows", "doc_id", "text_hash", "gram", "doc", "n", "weight"])

    return run


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between each two cuts as one binary value."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in column])


def _score_share(rows: pa.Table) -> pa.Table:
    """What one share's n-grams add to the scores of the texts that hold them."""
    lengths = pc.binary_length(rows.column("doc")).to_numpy().astype(np.int64) // 2
    doc = _unpacked(rows.column("doc"), np.uint16).astype(np.int64)
    texts = np.maximum.reduceat(doc, np.cumsum(lengths) - lengths) + 1
    begins = np.concatenate([[0], np.cumsum(texts)])
    _, gram = np.unique(_unpacked(rows.column("gram"), np.uint64), return_inverse=True)
    log = np.log(np.bincount(gram, _unpacked(rows.column("n"), np.int32)))
    score = np.bincount(doc + np.repeat(begins[:-1], lengths), log[gram] * _unpacked(rows.column("weight"), np.int32), minlength=begins[-1])
    some = np.flatnonzero(score)
    cuts = np.searchsorted(some, begins)
    doc = (some - np.repeat(begins[:-1], np.diff(cuts))).astype(np.uint16)
    return (rows.select(["piece", "rows", "doc_id", "text_hash"])
            .append_column("doc", _packed(doc, cuts)).append_column("score", _packed(score[some], cuts)))


def _score_piece(rows: pa.Table) -> pa.Table:
    """The scores of one piece's texts, added up over the shares."""
    if len(rows) != rows.column("rows")[0].as_py():
        raise RuntimeError("the documents came in another order when a lost task ran again; store them before scoring")
    texts = [rows.column(c).drop_null().combine_chunks().flatten() for c in ("doc_id", "text_hash")]
    score = np.bincount(_unpacked(rows.column("doc"), np.uint16), _unpacked(rows.column("score"), np.float64), minlength=len(texts[0]))
    return pa.table({"doc_id": texts[0], "text_hash": texts[1], "score": score.astype(np.float64)})


@frees_shuffles
def score_documents(docs: DataFrame, backoff: float = BACKOFF, order: int = ORDER, parts: int = PARTS) -> DataFrame:
    """One row ``(doc_id, n_words, log_score)`` per document, with counts taken from all of ``docs``.

    ``order`` is the number of words in the longest n-grams, two at least.  ``log_score``
    is the summed natural log of the words' scores; divide it by ``n_words`` to compare
    texts.  Words are runs without ASCII white space, small and capital ASCII letters
    alike.  A word with fewer than ``order - 1`` words before it backs off once for each
    one missing.  A text that is null or has no words has 0 for both.  Other columns are
    ignored; repeated rows count each time and give repeated results.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    checkpoint_root(docs.sparkSession)
    # The hash tells a missing doc_id from 0, which stands for it in the shares.
    texts = docs.select("doc_id", F.xxhash64("text", F.isnull("doc_id")).alias("text_hash"), "text")
    numbered = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(0).cast("long")))
    keys = (texts.mapInArrow(_count_words, "doc_id long, text_hash long, n_words long")
            .groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"), F.first("n_words").alias("n_words")).checkpoint())
    total = keys.agg(F.sum(F.col("copies") * F.col("n_words"))).first()[0] or 1
    shares = math.ceil(2 * total / parts / _SHARE_GRAMS)
    sums = [numbered.mapInArrow(_deal(order, part, parts, shares), _SHARE).groupBy("share")
            .applyInArrow(_score_share, f"{_PIECE}, score binary").groupBy("piece")
            .applyInArrow(_score_piece, "doc_id long, text_hash long, score double").checkpoint() for part in range(parts)]
    scores = sums[0]
    for more in sums[1:]:
        scores = scores.unionByName(more)
    scores = scores.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.sum("score").alias("score"))
    short = F.least("n_words", F.lit(order - 1))
    start = (short * order - short * (short + 1) / 2) * math.log(backoff) - math.log(total)
    return (keys.join(scores, (F.coalesce("doc_id", F.lit(0)) == F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "n_words", F.when(F.col("n_words") > 0, start + F.coalesce(F.col("score") / F.col("copies"), F.lit(0.0)))
                    .otherwise(0.0).alias("log_score")))


def score_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-off score of every document under the word n-grams of all documents."""
    return score_documents(read_source(spark, data_dir, "documents"))
