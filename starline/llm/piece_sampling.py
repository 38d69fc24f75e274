"""SentencePiece encoding with several distinct sampled segmentations, and decoding.

A text's segmentations are the paths through its piece lattice.  ``k`` of them are
drawn without replacement by the Gumbel top-k trick: every segmentation gets its
log probability plus Gumbel noise, and the ``k`` greatest win.  A best-first search
finds them without listing the rest.  The greatest value below any lattice branch
is itself Gumbel distributed, so the search opens the branch with the best bound,
completes it by sampling, and gives bounds to the branches it passed.

Values are held as ``exp(-value)``: the greatest value is then the earliest arrival
of a race in which a branch of probability ``p`` runs at rate ``p``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm.lattice import SPACE, PieceTable, build, code_points, vocabulary
from starline.llm.wordhash import chunks, mix
from starline.sources.tables import read_source

SAMPLES = 2
_RANK_OFFSET = 10
_LEAST_LOG = 745
_CHUNK_BYTES = 2 << 20
# A task remembers the lattices of about this many words and characters, then begins anew.
_REMEMBERED_WORDS = 100_000
_REMEMBERED_CHARACTERS = 1_500_000


@dataclass
class Pieces:
    """A vocabulary ready for sampling: what each id writes, and its weight."""

    table: PieceTable
    weight: np.ndarray
    byte_ids: np.ndarray
    written: list[bytes]


def sampling_pieces(pieces: list[str]) -> Pieces:
    """Weights fall with a piece's place in the vocabulary, as frequencies do in Zipf's law.

    ``<0x41>`` writes one byte and serves characters that no piece covers; other
    pieces in angle brackets are control marks and write nothing.
    """
    byte_ids, written, plain = np.zeros(256, dtype=np.int32), [], {}
    for number, piece in enumerate(pieces):
        if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
            byte_ids[int(piece[3:5], 16)] = number
            written.append(bytes([int(piece[3:5], 16)]))
        elif piece in ("<unk>", "<s>", "</s>"):
            written.append(b"")
        else:
            text = piece.replace(SPACE, " ")
            written.append(text.encode())
            if " " not in text.lstrip(" "):
                plain[text] = number
    return Pieces(PieceTable(plain), 1 / (np.arange(len(pieces)) + _RANK_OFFSET), byte_ids, written)


def _cut_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Offsets of each text's words, each word's number, and the distinct words; texts get a space in front."""
    spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
    ends = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64))
    data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8)[: ends[-1]]
    space = data == 32
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[np.concatenate([[0], ends[:-1]])] = True
    word_start = np.flatnonzero(start)
    offsets = pa.py_buffer(np.append(word_start, len(data)).astype(np.int32))
    words = pa.StringArray.from_buffers(len(word_start), offsets, pa.py_buffer(data)).dictionary_encode()
    at = np.concatenate([[0], np.searchsorted(word_start, ends)])
    return at, words.indices.to_numpy(zero_copy_only=False), words.dictionary


class _Choices:
    """The arcs that leave each node of the words seen so far, with their probabilities given the node."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.first, self.lo = np.zeros(0, np.int32), np.zeros(1, np.int32)
        self.source, self.target, self.piece = (np.zeros(0, np.int32) for _ in range(3))
        self.log_chance, self.edge, self.ends = np.zeros(0), np.zeros(0), np.zeros(0, bool)

    def number(self, words: pa.Array) -> np.ndarray:
        """The words' numbers here; words not seen before are added."""
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        characters = len(self.ends) + (pc.sum(pc.utf8_length(new)).as_py() or 0)
        if len(self.words) + len(new) > _REMEMBERED_WORDS or characters > _REMEMBERED_CHARACTERS:
            self._forget()
            new = words
        if len(new):
            self._add(new)
            self.words = pa.concat_arrays([self.words, new])
        return pc.index_in(words, value_set=self.words).to_numpy(zero_copy_only=False)

    def _add(self, words: pa.Array) -> None:
        lattice = build(self.pieces.table, *code_points(words.to_pylist()))
        ascii = np.flatnonzero((lattice.piece < 0) & (lattice.piece > -128))
        lattice.piece[ascii] = self.pieces.byte_ids[-lattice.piece[ascii]]
        weight = np.log(self.pieces.weight)[np.where(lattice.piece < 0, len(self.pieces.weight) - 1, lattice.piece)]
        behind = lattice.log_backward(weight)
        order = np.lexsort((lattice.target, lattice.source))
        source, target = lattice.source[order], lattice.target[order]
        chance = np.exp(weight[order] + behind[target] - behind[source])
        lo = np.searchsorted(source, np.arange(len(behind) + 1))
        chance[np.diff(lo)[source] == 1] = 1
        total = np.cumsum(chance)
        base = len(self.ends)
        edge = source + np.minimum(total - np.concatenate([[0.0], total])[lo[source]], 1)
        # The last arc of a node takes what rounding leaves.
        final = lo[1:][np.diff(lo) > 0] - 1
        edge[final] = source[final] + 1
        ends = np.zeros(len(behind), dtype=bool)
        ends[lattice.last] = True
        for name, more in (("first", lattice.first + base), ("source", source + base), ("target", target + base),
                           ("piece", lattice.piece[order]), ("log_chance", np.log(np.minimum(chance, 1))),
                           ("edge", edge + base), ("ends", ends), ("lo", lo[1:] + self.lo[-1])):
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, more.astype(old.dtype)]))

    def draw(self, words: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One sampled path through each word: all arcs in order, and the offset of each word's arcs."""
        # Words in the order of their nodes keep the look-ups below in one part of memory.
        live, steps = np.argsort(words, kind="stable"), []
        node = self.first[words[live]]
        count = np.zeros(len(words), dtype=np.int64)
        while len(live):
            arc = np.searchsorted(self.edge, node + _uniform(seed[live] ^ _salt(len(steps))), side="right")
            steps.append((live, arc))
            count[live] += 1
            node = self.target[arc]
            more = ~self.ends[node]
            live, node = live[more], node[more]
        at = np.concatenate([[0], np.cumsum(count)])
        arcs = np.empty(at[-1], dtype=np.int64)
        for step, (live, arc) in enumerate(steps):
            arcs[at[live] + step] = arc
        return arcs, at


def _salt(number: int) -> np.uint64:
    return mix(np.array([number + 1]))[0]


def _uniform(seed: np.ndarray) -> np.ndarray:
    return (mix(seed) >> np.uint64(11)).astype(np.float64) * 2.0**-53


class _Text:
    """The search over one text's segmentations."""

    def __init__(self, choices: _Choices, seed: int):
        self.choices, self.random = choices, np.random.Generator(np.random.PCG64(seed))
        self.paths: list[np.ndarray] = []
        self.owner: list[np.ndarray] = []  # the word of each step
        self.bounds: list[np.ndarray] = []  # arrival of the best segmentation in the branch passed at each step
        self.taken: dict[tuple[int, int], list[int]] = {}
        self.time = 0.0

    def _add(self, path: np.ndarray, owner: np.ndarray, since: int) -> None:
        log = self.choices.log_chance[path]
        before = np.cumsum(log) - log
        # Branches further on have a probability below the smallest float.
        within = int(np.searchsorted(-before, _LEAST_LOG))
        rate = np.exp(before[:within]) * np.abs(np.expm1(log[:within]))
        rate[:since] = 0
        with np.errstate(divide="ignore", over="ignore"):
            self.bounds.append(self.time + self.random.standard_exponential(within) / rate)
        self.paths.append(path)
        self.owner.append(owner)

    def next(self, fresh: np.ndarray, owner: np.ndarray) -> bool:
        """Find the next segmentation; ``fresh`` is an independent sample that completes it."""
        if not self.paths:
            self.time = self.random.standard_exponential()
            self._add(fresh, owner, 0)
            return True
        time, which, step = min((float(b.min(initial=np.inf)), s, int(b.argmin()) if len(b) else 0) for s, b in enumerate(self.bounds))
        if time == np.inf:
            return False
        self.time = time
        c, path = self.choices, self.paths[which]
        taken = self.taken.setdefault((which, step), [int(path[step])])
        node = c.source[path[step]]
        rest = [a for a in range(int(c.lo[node]), int(c.lo[node + 1])) if a not in taken]
        chance = np.exp(c.log_chance[rest]).tolist()
        mark, turn = self.random.random() * sum(chance), [rest[-1]]
        for arc, share in zip(rest, chance):
            mark -= share
            if mark < 0:
                turn = [arc]
                break
        taken.append(turn[0])
        rate = float(np.exp(c.log_chance[path[:step]].sum())) * sum(x for a, x in zip(rest, chance) if a != turn[0])
        self.bounds[which][step] = time + self.random.standard_exponential() / rate if rate > 0 else np.inf
        while not c.ends[c.target[turn[-1]]]:
            node = c.target[turn[-1]]
            turn.append(min(int(np.searchsorted(c.edge, node + self.random.random(), side="right")), int(c.lo[node + 1]) - 1))
        word = self.owner[which][step]
        later = int(np.searchsorted(owner, word, side="right"))
        self._add(np.concatenate([path[:step], turn, fresh[later:]]),
                  np.concatenate([self.owner[which][:step], np.full(len(turn), word), owner[later:]]), step + 1)
        return True

    def last_bound(self) -> float:
        return min((float(b.min(initial=np.inf)) for b in self.bounds), default=np.inf)


def _encode(pieces: Pieces, samples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices = _Choices(pieces)
        for batch in batches:
            for start, stop in chunks(batch.column("text"), _CHUNK_BYTES):
                yield _encode_texts(choices, samples, batch.slice(start, stop - start))

    return run


def _encode_texts(choices: _Choices, samples: int, part: pa.RecordBatch) -> pa.RecordBatch:
    at, number, words = _cut_words(part.column("text"))
    number = choices.number(words)[number]
    seeds = mix(part.column("seed").to_numpy(zero_copy_only=False).view(np.uint64))
    place = np.arange(len(number)) - np.repeat(at[:-1], np.diff(at))
    word_seed = np.repeat(seeds, np.diff(at)) + mix(place)
    texts = [_Text(choices, int(s)) for s in seeds]
    empty = pc.equal(pc.fill_null(pc.binary_length(part.column("text")), 0), 0).to_numpy(zero_copy_only=False)
    for turn in range(samples):
        arcs, step = choices.draw(number, mix(word_seed ^ _salt(turn)))
        owner = np.repeat(place, np.diff(step))
        for i, text in enumerate(texts):
            if not empty[i] and len(text.paths) == turn:
                text.next(arcs[step[at[i]] : step[at[i + 1]]], owner[step[at[i]] : step[at[i + 1]]])
    row, rank, ids, chance, included = [], [], [], [], []
    for i, text in enumerate(texts):
        last = text.last_bound()
        for s, path in enumerate(text.paths):
            log = float(choices.log_chance[path].sum())
            row.append(i)
            rank.append(s + 1)
            ids.append(_ids(choices.pieces, choices.piece[path]))
            chance.append(log)
            # log(1 - exp(-p * last)), without underflow for the tiny p of a long text
            rate = np.exp(log) * last if last < np.inf else np.inf
            included.append(log + float(np.log(last)) if rate < 1e-12 else float(np.log(-np.expm1(-rate))))
        if empty[i]:
            row.append(i)
            rank.append(1)
            ids.append(np.zeros(0, dtype=np.int32))
            chance.append(0.0)
            included.append(0.0)
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        part.column("key").take(pa.array(row, pa.int64())), pa.array(rank, pa.int32()),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))),
        pa.array(chance, pa.float64()), pa.array(included, pa.float64()),
    ], names=["key", "sample", "pieces", "log_prob", "log_inclusion"])


def _ids(pieces: Pieces, found: np.ndarray) -> np.ndarray:
    """Piece ids, with the bytes of characters that no piece covers."""
    odd = np.flatnonzero(found < 0)
    if not len(odd):
        return found
    spelt = [pieces.byte_ids[np.frombuffer(chr(-found[i]).encode(), dtype=np.uint8)] for i in odd]
    parts = np.split(found, np.sort(np.concatenate([odd, odd + 1])))
    parts[1::2] = spelt
    return np.concatenate(parts)


def encode_samples(docs: DataFrame, key: str = "doc_id", samples: int = SAMPLES,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Rows ``(key, sample, pieces, log_prob, log_inclusion)``: distinct segmentations of each whole text.

    ``sample`` counts from 1 in the order drawn; a text with fewer than ``samples``
    segmentations gives them all.  ``log_inclusion`` is the log of the chance that
    the segmentation is among those drawn, given the best value left out, for use as
    an inverse weight.  The draw depends only on the row's key and text.  A null or
    empty text gives one row without pieces.  Other columns are ignored.
    """
    pieces = sampling_pieces(vocabulary(tokenizer_dir))
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), "text")
    return rows.mapInArrow(
        _encode(pieces, samples),
        f"key {kind}, sample int, pieces array<int>, log_prob double, log_inclusion double").withColumnRenamed("key", key)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with a column ``text`` that its ``pieces`` spell; null pieces give null.

    Bytes that form no character, which encoding never yields, become U+FFFD.
    """
    written = sampling_pieces(vocabulary(tokenizer_dir)).written

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = pa.array(written, pa.binary())
        for batch in batches:
            ids = batch.column("pieces")
            parts = pa.ListArray.from_arrays(ids.offsets, spelling.take(ids.values), mask=ids.is_null())
            texts = [None if x is None else x.removeprefix(b" ").decode("utf-8", "replace")
                     for x in pc.binary_join(parts, b"").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    rows = encoded.drop("text")
    schema = rows.schema.simpleString()[len("struct<") : -1]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, text string") if schema else encoded


def encode_samples_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return encode_samples(read_source(spark, data_dir, "documents"))
