"""All ways to cut words into pieces of a fixed vocabulary, for many words at once.

A word's segmentations form a lattice: its nodes are the places between
characters, its arcs the vocabulary's pieces that fit there.  Finding the arcs and
summing over all paths are array operations over every word of a batch, so the
number of Python steps depends on the longest word and not on the number of words.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np

from starline.llm.wordhash import mix

SPACE = "▁"
_BITS = 22


def vocabulary(folder: str | None = None, file: str = "piece_bpe_32k.model") -> list[str]:
    """The pieces of a SentencePiece model in id order; ``folder`` defaults to TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in a row, and the offset of each text in them."""
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return flat, np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return mix(hashes + characters.astype(np.uint64) + np.uint64(1))


class PieceTable:
    """Finds the pieces that start at any place of a batch of words."""

    def __init__(self, pieces: dict[str, int]):
        self.longest = max(map(len, pieces), default=0)
        characters, offsets = code_points(list(pieces))
        size, numbers = np.diff(offsets), np.fromiter(pieces.values(), np.int64, len(pieces))
        h, left = np.zeros(len(pieces), dtype=np.uint64), np.arange(len(pieces))
        starts, full = [h[:0]], np.zeros(len(pieces), dtype=np.uint64)
        for place in range(self.longest):
            left = left[size[left] > place]
            h[left] = _extend(h[left], characters[offsets[left] + place])
            starts.append(h[left])
            ended = left[size[left] == place + 1]
            full[ended] = h[ended]
        order = np.argsort(full)
        self.hashes, self.numbers = full[order], numbers[order]
        # Bit maps answer most look-ups: 1 for a piece's beginning, 2 for a whole piece.
        self.kind = np.zeros(1 << _BITS, dtype=np.uint8)
        self.kind[np.concatenate(starts) >> np.uint64(64 - _BITS)] |= 1
        self.kind[self.hashes >> np.uint64(64 - _BITS)] |= 2

    def find(self, characters: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and number of every piece; ``room``: characters left in the word at each place."""
        at = np.arange(len(characters))
        h = np.zeros(len(characters), dtype=np.uint64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in range(1, self.longest + 1):
            h = _extend(h, characters[at + length - 1])
            kind = self.kind[h >> np.uint64(64 - _BITS)]
            whole = np.flatnonzero(kind & 2)
            place = np.minimum(np.searchsorted(self.hashes, h[whole]), len(self.hashes) - 1)
            real = self.hashes[place] == h[whole]
            found.append((at[whole][real], np.full(int(real.sum()), length), self.numbers[place[real]]))
            more = (kind & 1).astype(bool) & (room[at] > length)
            at, h = at[more], h[more]
            if not len(at):
                break
        starts, lengths, numbers = (np.concatenate(x) for x in zip(*found)) if found else (at, at, at)
        return starts, lengths, numbers


@dataclass
class Lattice:
    """Arcs between nodes; a word of n characters has n + 1 nodes in a row, from ``first`` to ``last``."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    step: np.ndarray  # characters of the word before the arc's end
    first: np.ndarray
    last: np.ndarray

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """Summed weight of all paths from a word's start to each node; weight: a row for each arc."""
        total = np.zeros((int(self.last[-1]) + 1 if len(self.last) else 0, weight.shape[1]))
        total[self.first] = 1
        order = np.lexsort((self.target, self.step))
        return _sweep(total, order, self.step[order], self.source, self.target, weight)

    def backward(self, weight: np.ndarray) -> np.ndarray:
        """Summed weight of all paths from each node to its word's end."""
        total = np.zeros((int(self.last[-1]) + 1 if len(self.last) else 0, weight.shape[1]))
        total[self.last] = 1
        left = np.repeat(self.last, self.last - self.first + 1)[self.source] - self.source
        order = np.lexsort((self.source, left))
        return _sweep(total, order, left[order], self.target, self.source, weight)

    def log_backward(self, log_weight: np.ndarray) -> np.ndarray:
        """Log of the summed weight of all paths from each node to its word's end, for words of any length."""
        total = np.zeros(int(self.last[-1]) + 1 if len(self.last) else 0)
        left = np.repeat(self.last, self.last - self.first + 1)[self.source] - self.source
        order = np.lexsort((self.source, left))
        source, target, log_weight = self.source[order], self.target[order], log_weight[order]
        heads = np.flatnonzero(np.diff(source, prepend=-1))
        ends = np.append(heads[1:], len(source))
        level = np.flatnonzero(np.diff(left[order][heads], prepend=-1, append=-1))
        for a, b in zip(level[:-1], level[1:]):
            start, stop = heads[a], ends[b - 1]
            value, first = total[target[start:stop]] + log_weight[start:stop], heads[a:b] - start
            most = np.maximum.reduceat(value, first)
            value = np.exp(value - np.repeat(most, ends[a:b] - heads[a:b]))
            total[source[heads[a:b]]] = most + np.log(np.add.reduceat(value, first))
        return total


def _sweep(total, order, level, give, take, weight) -> np.ndarray:
    cuts = np.flatnonzero(np.diff(level, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        arcs = order[a:b]
        to = take[arcs]
        heads = np.flatnonzero(np.diff(to, prepend=-1))
        total[to[heads]] = np.add.reduceat(total[give[arcs]] * weight[arcs], heads, axis=0)
    return total


def build(table: PieceTable, characters: np.ndarray, offsets: np.ndarray, unknown: int | None = None) -> Lattice:
    """The lattice of words given as one run of characters.

    A character that no piece covers alone gets an arc of its own with the number
    ``unknown`` (None: minus its code point), so every word has a path.
    """
    size = np.diff(offsets)
    word = np.repeat(np.arange(len(size)), size)
    inside = np.arange(len(characters)) - offsets[word]
    start, length, piece = table.find(characters, size[word] - inside)
    alone = np.zeros(len(characters), dtype=bool)
    alone[start[length == 1]] = True
    rest = np.flatnonzero(~alone)
    start = np.concatenate([start, rest])
    length = np.concatenate([length, np.ones(len(rest), dtype=np.int64)])
    piece = np.concatenate([piece, -characters[rest].astype(np.int64) if unknown is None else np.full(len(rest), unknown)])
    source = start + word[start]
    return Lattice(source, source + length, piece, inside[start] + length,
                   offsets[:-1] + np.arange(len(size)), offsets[1:] + np.arange(len(size)))
