"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Letters fall into 16 groups, and a word is described by how many letters of each group
it has.  One letter more, less or replaced changes these counts by one surplus and one
deficit at most.  The words form a trie, a level for each group and a branch for each
count.  A depth-first walk takes along all words searched for, each with its surplus and
deficit still to spend, and compares letters only with the words of the leaves it reaches.

The trie is split by its first levels into cells for the tasks.  A word lies in one cell
and also visits those neighbouring cells in which a word near it can lie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm.scratch import frees_shuffles
from starline.session import checkpoint_root
from starline.sources.tables import read_source

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A variant's form is at least this many times as frequent.
FORM_RATIO = 10
# One letter is lost from one word form in so many of a document.
LOSS = 31
# The letter groups in the order of the trie's levels; all other letters make the last one.
LETTER_GROUPS = ["e", "t", "n", "a", "i", "o", "h", "s", "r", "d", "l", "u", "cgm", "fpwy", "bjkqvxz"]
LEVELS = len(LETTER_GROUPS) + 1
# Higher counts are taken as this one, which keeps differences of one or less as they are.
MOST = 7
CELL_WORDS = 30_000
_LEAF = 48
_WINDOW = 1 << 20
_HELD_WORDS = 300_000
_SHORT = 32  # letters compared as arrays; longer words one by one

_RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
_GAP = re.compile("[^a-zÀ-ÿ]")
_GROUP = np.full(256, LEVELS - 1)
for _level, _letters in enumerate(LETTER_GROUPS):
    _GROUP[list(_letters.encode())] = _level
_SHIFT = np.uint64(4) * np.arange(LEVELS - 1, -1, -1, dtype=np.uint64)
_GUARD = np.bitwise_or.reduce(np.uint64(8) << _SHIFT)


def _windows(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that cut no word."""
    start = 0
    while len(text) - start > _WINDOW:
        gap = _GAP.search(text, start + _WINDOW)
        stop = gap.start() if gap else len(text)
        yield start, stop
        start = stop
    yield start, len(text)


def _count_words(loss: int):
    """Words of each task with their number of occurrences, one letter lost from some of them."""

    def table(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            lower = pc.ascii_lower(batch.column("text"))
            for key, text in zip(batch.column("key"), lower):
                salt, text = crc32(f"{key.as_py()}:".encode()), text.as_py()
                for start, stop in _windows(text):
                    for word, n in Counter(_RUN.findall(text, start, stop)).items():
                        draw = crc32(word.encode(), salt)
                        if draw % loss == 0:
                            at = draw % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < LEAST_LETTERS:
                                continue
                        seen[word] += n
                    if len(seen) > _HELD_WORDS:
                        yield table(seen)
                        seen = Counter()
        yield table(seen)

    return run


def count_words(docs: DataFrame, loss: int = LOSS, least: int = LEAST_COUNT) -> DataFrame:
    """The words ``(word, n)`` of all texts with at least ``LEAST_LETTERS`` letters and ``least`` occurrences.

    A word is a longest run of Latin letters up to U+00FF, with A to Z made small.  In
    one of ``loss`` documents that hold a word, by checksum of both, it loses a letter.
    """
    rows = docs.filter("text IS NOT NULL").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "text")
    return (rows.mapInArrow(_count_words(loss), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """The group counts of Latin-1 words, four bits each, the first level highest."""
    size = np.array([len(w) for w in words])
    if not len(size):
        return np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(size)), size)
    letters = np.frombuffer(b"".join(words), np.uint8)
    counts = np.bincount(owner * LEVELS + _GROUP[letters], minlength=len(size) * LEVELS).reshape(-1, LEVELS)
    return (np.minimum(counts, MOST).astype(np.uint64) << _SHIFT).sum(axis=1, dtype=np.uint64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = letter_counts([w.encode("latin-1") for w in batch.column("word").to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts.astype(np.int64))], names=["word", "n", "counts"])


def _levels_for(words: DataFrame, most: int) -> int:
    """The least number of levels that splits the trie into cells of ``most`` words; all levels if none does."""
    levels = F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))
    cells = (words.groupBy("counts").agg(F.count(F.lit(1)).alias("words")).select("counts", "words", levels.alias("level"))
             .groupBy("level", F.expr(f"shiftrightunsigned(counts, 4 * ({LEVELS} - level))").alias("cell")).agg(F.sum("words").alias("words")))
    largest = cells.groupBy("level").agg(F.max("words").alias("words")).collect()
    return min([r["level"] for r in largest if r["words"] <= most], default=LEVELS)


def _deal(levels: int):
    """Each word in its own cell and in the later ones of the cells where a near word can lie."""
    steps = [np.int64(1 << 4 * k) for k in range(levels)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = batch.column("counts").to_numpy() >> (4 * (LEVELS - levels))
            digit = [(home >> (4 * k)) & 15 for k in range(levels)]
            yield _cells(batch, np.arange(len(home)), home, True)
            for up in range(levels):
                # One letter more up here, and one less in a lower place or nowhere, lead to a later cell.
                for down in range(-1, up):
                    fits = digit[up] < MOST
                    if down >= 0:
                        fits = fits & (digit[down] > 0)
                    rows = np.flatnonzero(fits)
                    yield _cells(batch, rows, home[rows] + steps[up] - (steps[down] if down >= 0 else 0), False)

    return run


def _cells(batch: pa.RecordBatch, rows: np.ndarray, cell: np.ndarray, own: bool) -> pa.RecordBatch:
    kept = batch.take(pa.array(rows))
    return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.full(len(rows), own)), kept.column("word"), kept.column("n"), kept.column("counts")],
                                      names=["cell", "own", "word", "n", "counts"])


def leaves(members: np.ndarray, searched: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Walk the trie of the sorted counts ``members`` depth first with all ``searched`` ones.

    Yields, for each leaf that is reached, the searched words that get there and the
    leaf's range in ``members``.
    """
    free = np.zeros(len(searched), bool)
    stack = [(0, 0, len(members), np.arange(len(searched)), free, free)]
    while stack:
        level, low, high, who, surplus, deficit = stack.pop()
        if level == LEVELS or high - low <= _LEAF:
            yield who, low, high
            continue
        shift = _SHIFT[level]
        branch = ((members[low:high] >> shift) & np.uint64(15)).astype(np.int8)
        wanted = ((searched[who] >> shift) & np.uint64(15)).astype(np.int8)
        cuts = np.searchsorted(branch, np.arange(MOST + 2))
        for count in range(MOST + 1):
            if cuts[count] == cuts[count + 1]:
                continue
            over, under = wanted == count + 1, wanted == count - 1
            go = np.flatnonzero((wanted == count) | (over & ~surplus) | (under & ~deficit))
            if len(go):
                stack.append((level + 1, low + int(cuts[count]), low + int(cuts[count + 1]), who[go], surplus[go] | over[go], deficit[go] | under[go]))


def _letters(words: list[bytes], back: bool) -> np.ndarray:
    cut = [w[: -_SHORT - 1 : -1] if back else w[:_SHORT] for w in words]
    return np.array(cut, dtype=f"S{_SHORT}").view(np.uint8).reshape(len(words), _SHORT)


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether two different words differ by one letter more, less or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def near_pairs(words: list[bytes], counts: np.ndarray, members: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of near words ``(searched, member)``, each once.

    The first ``members`` words are those of the trie, in ascending order of their
    counts; all words are searched for.
    """
    size = np.array([len(w) for w in words])
    ahead, back = _letters(words, False), _letters(words, True)
    found = []
    for who, low, high in leaves(counts[:members], counts):
        for start in range(0, len(who), max(1, 400_000 // (high - low))):
            some = who[start : start + max(1, 400_000 // (high - low))]
            # Equal counts leave no bit, one surplus a single bit and one deficit four.
            apart = ((counts[some, None] | _GUARD) - counts[None, low:high]) ^ _GUARD
            a, b = np.nonzero(np.bitwise_count(apart) <= 5)
            a, b = some[a], b + low
            fits = (a > b) & (np.abs(size[a] - size[b]) <= 1)
            a, b = a[fits], b[fits]
            most = np.maximum(size[a], size[b])
            long = most > _SHORT
            equal = (_same(ahead, a, b) + _same(back, a, b) >= most - 1) & ~long
            equal[long] = [one_edit(words[x], words[y]) for x, y in zip(a[long], b[long])]
            found.append((a[equal], b[equal]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(x) for x in zip(*found))


def _same(letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two different words have in common from this end."""
    return (letters[a] != letters[b]).argmax(axis=1)


_NEAR = "word string, n long, n_near long, near string, near_n long"


def _search(cell: pa.Table) -> pa.Table:
    """The words of one cell and its visitors, with the near words found here."""
    cell = cell.sort_by([("own", "descending"), ("counts", "ascending")])
    text = cell.column("word").to_pylist()
    words = [w.encode("latin-1") for w in text]
    own = int(pc.sum(cell.column("own")).as_py())
    n, counts = (cell.column(c).to_numpy() for c in ("n", "counts"))
    a, b = near_pairs(words, counts.astype(np.uint64), own) if own else (np.zeros(0, int), np.zeros(0, int))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.empty(len(words), np.int64)
    order[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    by = np.lexsort((order[b], -n[b], a))
    a, b = a[by], b[by]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    n_near = np.bincount(a, minlength=len(words))
    best = np.full(len(words), -1)
    best[a[first]] = b[first]
    rows = np.flatnonzero((np.arange(len(words)) < own) | (n_near > 0))
    best = best[rows]
    none = best < 0
    return pa.table({"word": cell.column("word").take(pa.array(rows)), "n": n[rows], "n_near": n_near[rows],
                     "near": cell.column("word").take(pa.array(best, mask=none)), "near_n": pa.array(n[best], mask=none)})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Each word of ``words`` ``(word, n)`` with the number of words near it and the most frequent of them.

    Of equally frequent ones the first in code-point order is given; without any, ``near``
    and ``near_n`` are null.  The trie is split so far that a cell has ``cell_words`` words
    at most, or only words with equal counts.
    """
    checkpoint_root(words.sparkSession)
    described = words.mapInArrow(_describe, "word string, n long, counts long").checkpoint()
    cells = described.mapInArrow(_deal(_levels_for(described, cell_words)), "cell long, own boolean, word string, n long, counts long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    return (cells.groupBy("cell").applyInArrow(_search, _NEAR).groupBy("word")
            .agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def _roots(links: DataFrame) -> DataFrame:
    """The last word that is reached from each ``word`` by its ``form`` and so on."""
    ends = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = ends.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        ends = (ends.join(ahead, F.col("root") == F.col("_from"), "left")
                .select("word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("moved")).checkpoint())
        # Every round doubles the steps taken, and counts grow tenfold with each step.
        if ends.filter("moved").isEmpty():
            return ends.select("word", "root")


@frees_shuffles
def group_variants(docs: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The words of all texts with the form that each is a variant of.

    Gives ``(word, form, root, n, n_near, form_n)``.  ``form`` is the most frequent word
    near a word (see :func:`near_words`) if it occurs ``ratio`` times as often, else null;
    ``root`` is the end of the chain of forms, the word itself if it has none.  Null and
    empty texts have no words, repeated rows count each time, and a null ``doc_id`` counts
    as an empty one.  Other columns are ignored.
    """
    near = near_words(count_words(docs))
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = near.select("word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near",
                        F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with the more frequent spelling that it is a variant of."""
    return group_variants(read_source(spark, data_dir, "documents"))
