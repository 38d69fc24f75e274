"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding every section on its own would cut tokens at section boundaries and count
more of them than training will see.  Here a text is encoded once; each token's span
of bytes follows from the lengths of the tokens before it, and an interval join of
spans and sections attributes the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starline.llm.wordhash import chunks
from starline.sources.tables import read_source

# How the vocabulary's texts are split before pieces are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in parts that end before a space after a letter or digit,
# where the pattern splits in any case.
PART_CHARS = 100_000


def load_ranks(folder: str | None = None, file: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """A rank file's tokens; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def line_sections(text: bytes) -> np.ndarray:
    """Where each line ends, with its line end; a text without any is one line."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section.

    A token that crosses a boundary belongs to the section with most of its bytes, and
    of equals to the first.
    """
    starts = np.concatenate([[0], token_ends])[:-1]
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    for i in np.flatnonzero(last > first):
        own = np.arange(first[i], last[i] + 1)
        begin = np.maximum(starts[i], np.where(own > 0, section_ends[own - 1], 0))
        owner[i] = own[np.argmax(np.minimum(token_ends[i], section_ends[own]) - begin)]
    return np.bincount(owner, minlength=len(section_ends))


def _parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART_CHARS:
        cut = text.find(" ", at + PART_CHARS)
        while cut > 0 and not (text[cut - 1].isalpha() and text[cut + 1 : cut + 2].isalpha()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def _count(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        length = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            length[rank] = len(token)
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                rows, columns = [], [[], [], [], []]
                for row, text in enumerate(part.column("text").to_pylist()):
                    data = (text or "").encode()
                    ends = line_sections(data)
                    ids = np.array([i for p in _parts(text or "") for i in encoding.encode_ordinary(p)], dtype=np.int64)
                    # Section places are reported in characters.
                    character = np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80) if data else np.zeros(1, int)
                    place = character[np.maximum(ends - 1, 0)]
                    rows.append(np.full(len(ends), row))
                    for column, values in zip(columns, (np.arange(len(ends)), np.concatenate([[0], place[:-1]]), place,
                                                        attribute(np.cumsum(length[ids]), ends))):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)],
                    names=["doc_id", "section", "start", "end", "n_tokens"])

    return run


def count_section_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Rows ``(doc_id, section, start, end, n_tokens)``: the lines of each text and their tokens.

    ``start`` and ``end`` count characters, ends exclusive, line ends included.  The
    sections' counts add up to the tokens of the whole text.  A null or empty text is one
    empty section.  Other columns are ignored; repeated rows give repeated results.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _count(load_ranks(tokenizer_dir)), "doc_id long, section long, start long, end long, n_tokens long")


def count_section_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_source(spark, data_dir, "documents"))
