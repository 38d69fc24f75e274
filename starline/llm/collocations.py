"""Collocations: word sequences whose words occur together far more often than apart.

The texts of each task are indexed in shards of one language.  A shard's index is the
Burrows-Wheeler transform of its sequence of word numbers: the word before every place,
in the order of what follows there.  All places where a phrase occurs form an interval
of that order.  An interval's phrase becomes one word longer on the left by following
the transform, and the new interval lies in that of the same phrase without its last
word.  So each step counts all phrases one word longer and knows both phrases that each
extends.  Counts are summed over the shards.

A phrase can't be frequent unless its word pairs are.  Shards therefore first report
hashes of words and pairs alone, and those frequent in all shards together become a bit
filter.  It has a fixed largest size; where it lets a rare phrase pass, the sums drop it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.scratch import frees_shuffles
from starline.llm.wordhash import chunks, mix, word_hashes
from starline.session import checkpoint_root
from starline.sources.tables import read_source

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
MOST_FILTER_BITS = 1 << 30
_BUCKET = 1 << 15  # bits in one row of Spark's bitmap functions
_SHARD_BYTES = 3 << 20
_HELD_PHRASES = 1_000_000
_PROBES = (0, 17, 34)  # where in a key the numbers of its filter bits begin

_STOP = re.compile(r"[.,;:!?\n-\r]")
_KIND = np.zeros(256, np.uint8)
_KIND[[*b" \t"]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _parts(text: str, most: int) -> Iterator[str]:
    """A text in parts of about ``most`` characters that end where a piece does."""
    start = 0
    while stop := _STOP.search(text, start + most):
        yield text[start : stop.end()]
        start = stop.end()
    yield text[start:]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of a task as groups of one language each and of limited size."""
    waiting: dict[str, list[pa.Array]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for start, stop in chunks(batch.column("text")):
            lang, text = (batch.column(c).slice(start, stop - start) for c in ("lang", "text"))
            if text.nbytes > _SHARD_BYTES and len(text) == 1:
                for part in _parts(text[0].as_py(), _SHARD_BYTES):
                    yield lang[0].as_py(), pa.array([part])
                continue
            for own in pc.unique(lang).to_pylist():
                some = text.filter(pc.equal(lang, own))
                waiting.setdefault(own, []).append(some)
                size[own] = size.get(own, 0) + some.nbytes
            while sum(size.values()) > 2 * _SHARD_BYTES:
                largest = max(size, key=size.get)
                del size[largest]
                yield largest, pa.concat_arrays(waiting.pop(largest))
    for own, texts in waiting.items():
        yield own, pa.concat_arrays(texts)


def word_sequence(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers from 1 with a 0 between pieces and at the end, and the distinct words."""
    joined = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "", "\n")
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[: pc.sum(pc.binary_length(joined)).as_py() or 0]
    kind = _KIND[data]
    edge = np.flatnonzero(np.diff(kind == 0, prepend=False))
    starts, ends = edge[0::2], edge[1::2]
    if not len(starts):
        return np.zeros(1, np.int32), pa.array([], pa.string())
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])).dictionary_encode()
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[0]) > 0)
    sequence = np.zeros(place[-1] + 2, np.int32)
    sequence[place] = words.indices.to_numpy() + 1
    return sequence, words.dictionary


def transform(sequence: np.ndarray, depth: int) -> np.ndarray:
    """The number before each place of a sequence, places ordered by the ``depth`` numbers from there on."""
    rank, known = sequence, 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        step = min(known, depth - known)
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:]
        both = rank * np.int64(int(rank.max()) + 1) + ahead
        order = np.argsort(both)
        both = both[order]
        rank = np.empty_like(ahead)
        rank[order] = np.cumsum(np.diff(both, prepend=both[0]) != 0, dtype=np.int32)
        known += step
    return sequence[order - 1]


def phrases(before: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Count all phrases of 1 to ``depth`` numbers in the order given by :func:`transform`.

    For each length gives the first number of every phrase, the phrase without it and the
    phrase without its last number, both by their place among those one shorter, and the
    number of occurrences.  Phrases over a 0 are among them.
    """
    follow = np.argsort(before, kind="stable").astype(np.int32)
    first = before[follow]
    begins = np.diff(first, prepend=-1) != 0
    group = np.zeros(len(before), np.int32)
    for _ in range(depth):
        rest = group[follow]
        starts = np.flatnonzero(begins | (np.diff(rest, prepend=-1) != 0))
        yield first[starts], rest[starts], group[starts], np.diff(starts, append=len(before))
        group = np.zeros(len(before), np.int32)
        group[starts[1:]] = 1
        np.cumsum(group, out=group)


def _word_keys(lang: str, words: pa.Array) -> np.ndarray:
    """A hash for each word number, that of 0 unused."""
    return np.concatenate([np.zeros(1, np.uint64), mix(word_hashes(words)[0] + np.uint64(crc32(lang.encode())))])


def _hash_pairs(longest: int):
    """Hashes of a shard's words and word pairs with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            sequence, words = word_sequence(texts)
            key = _word_keys(lang, words)
            (word, _, _, n), (left, right, _, n_pair) = list(phrases(transform(sequence, longest), 2))
            yield _hashed(key[word[word > 0]], n[word > 0])
            real = (left > 0) & (word[right] > 0)
            yield _hashed(mix(key[left[real]] * _SPREAD + key[word[right[real]]]), n_pair[real])

    return run


def _hashed(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])


def _merged(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of a task's shards before they leave it, as far as memory allows."""
    held: list[pa.RecordBatch] = []
    while True:
        more = next(counts, None)
        if more is not None:
            held.append(more)
        if more is None or sum(map(len, held)) > _HELD_PHRASES:
            if not held:
                return
            # Each thread would hold its own table of the phrases it met.
            total = (pa.Table.from_batches(held).group_by(["lang", "size", "phrase"], use_threads=False)
                     .aggregate([("n", "sum")]).rename_columns(held[0].schema.names))
            held = total.combine_chunks().to_batches()
            if more is None or len(total) > _HELD_PHRASES // 2:
                yield from held
                held = []


def _count_phrases(longest: int, bits: np.ndarray):
    """A shard's phrases whose words and pairs pass the filter, and as an empty phrase its number of words."""

    def frequent(key: np.ndarray) -> np.ndarray:
        passed = np.ones(len(key), bool)
        for shift in _PROBES:
            place = (key >> np.uint64(shift)) & np.uint64(len(bits) * 8 - 1)
            passed &= (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return passed

    def rows(lang: str, size: int, text: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)), text, pa.array(n)],
                                          names=["lang", "size", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            sequence, words = word_sequence(texts)
            key = _word_keys(lang, words)
            yield rows(lang, 0, pa.array([""]), np.array([np.count_nonzero(sequence)]))
            kept, text = np.ones(1, bool), None
            for size, (first, rest, start, n) in enumerate(phrases(transform(sequence, longest), longest), 1):
                if size == 1:
                    good = (first > 0) & frequent(key[first])
                    single = first
                else:
                    good = (first > 0) & kept[rest] & kept[start]
                    if size == 2:
                        good[good] = frequent(mix(key[first[good]] * _SPREAD + key[single[rest[good]]]))
                some = np.flatnonzero(good)
                spelled = words.take(pa.array(first[some] - 1))
                if size > 1:
                    spelled = pc.binary_join_element_wise(spelled, text.take(pa.array(np.cumsum(kept)[rest[some]] - 1)), " ")
                yield rows(lang, size, spelled, n[some])
                kept, text = good, spelled

    return lambda batches: _merged(count(batches))


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """A bit array, of a power of two in size, in which the bits of every key are set: one for each probe."""
    bits = _BUCKET
    wanted = 32 * keys.count()
    while bits < min(wanted, MOST_FILTER_BITS):
        bits *= 2
    places = F.array(*[F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(bits - 1)) for shift in _PROBES])
    rows = (keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 15).alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(place & 32767)").alias("bits")).collect())
    out = np.zeros(bits // 8, np.uint8)
    for bucket, some in rows:
        out[bucket * _BUCKET // 8 :][: len(some)] = np.frombuffer(some, np.uint8)
    return out


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """All phrases ``(lang, size, phrase, n)`` of up to ``longest`` words that occur ``least`` times in a language.

    The row of size 0 holds a language's number of words, whatever it is.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.filter("text IS NOT NULL").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    total = F.sum("n").alias("n")
    keys = texts.mapInArrow(_hash_pairs(longest), "key long, n long").groupBy("key").agg(total).filter(F.col("n") >= least)
    bits = _filter_bits(keys.select("key").checkpoint())
    found = texts.mapInArrow(_count_phrases(longest, bits), "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(total).filter((F.col("n") >= least) | (F.col("size") == 0))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the cut at which its parts attract each other least.

    Gives ``(lang, phrase, size, a, l, r, n, score)``: the occurrences of the phrase, of its
    first and second part and of all words, and ``floor(1000 * a * n / (l * r))``.
    """
    phrase, words = F.col("phrase"), F.split("phrase", " ")
    cuts = (counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"),
                                             F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "size", "a", "k", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                    F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.col("size"))).alias("second")))
    known = counts.filter("size > 0")
    firsts = known.select("lang", phrase.alias("first"), F.col("n").alias("l"))
    seconds = known.select("lang", phrase.alias("second"), F.col("n").alias("r"))
    totals = counts.filter("size = 0").select("lang", "n")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    exact = cuts.join(firsts, ["lang", "first"]).join(seconds, ["lang", "second"]).join(totals, "lang").select(
        "lang", "phrase", "size", "a", "k", "l", "r", "n", (whole["a"] * 1000 * whole["n"]).alias("up"), (whole["l"] * whole["r"]).alias("down"))
    return (exact.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("up div down").alias("score"), "k", "size", "a", "l", "r", "n")).alias("c"))
            .select("lang", "phrase", "c.size", "c.a", "c.l", "c.r", "c.n", "c.score"))


def drop_fragments(scored: DataFrame) -> DataFrame:
    """``scored`` without the phrases that only ever occur within one and the same longer phrase.

    A phrase is no more frequent than any part of it, so one word more on the left or on
    the right shows whether there is such a longer phrase.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, F.lit(1), F.col("size") - 1), F.slice(words, F.lit(2), F.col("size") - 1))
    longer = (scored.filter("size > 2").select("lang", "a", F.explode(inner).alias("words"))
              .groupBy("lang", F.concat_ws(" ", "words").alias("phrase")).agg(F.max("a").alias("longer")))
    return scored.join(longer, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a").drop("longer")


@frees_shuffles
def find_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase has 2 to ``longest`` words and ``least`` occurrences or more; words are parted
    by spaces and tabs, and phrases don't reach over line ends or any of ``.,;:!?``.  A to Z
    count as small letters.  See :func:`score_phrases` for the figures.  Equal scores rank
    by occurrences, then by the phrase in code-point order.  A null ``lang`` is ``und``;
    null and empty texts have no words, repeated rows count each time, and other columns
    are ignored.
    """
    counts = count_phrases(docs, longest, least).checkpoint()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (drop_fragments(score_phrases(counts)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def find_collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return find_collocations(read_source(spark, data_dir, "documents"))
