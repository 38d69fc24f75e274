"""Language identification with piece unigrams summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary.  A
word's probability is the sum over every way to cut it into pieces, found with
the forward algorithm; a text's is the product over its words.  The piece
probabilities are estimated from labelled rows with a few rounds of
expectation-maximisation over the same lattices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.lattice import SPACE, PieceTable, build, code_points, vocabulary
from starline.llm.wordhash import chunks
from starline.sources.tables import read_source

ROWS_PER_LANGUAGE = 400
ROUNDS = 3
UNKNOWN_LANGUAGE = "und"
# Longer runs of letters are scored in parts of this length, which keeps sums in range.
LONGEST_WORD = 24
LONGEST_PIECE = 8
_FLOOR = 1e-7
# A task remembers the scores of about this many words, then begins anew.
_REMEMBERED_WORDS = 150_000


def letter_pieces(pieces: list[str]) -> list[str]:
    """The vocabulary's pieces that can occur in a lower-case word marked with its start."""
    plain = {p.lower() for p in pieces if len(p) <= LONGEST_PIECE and p != SPACE}
    return sorted(p for p in plain if p.removeprefix(SPACE).isalpha())


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row and the number of each word of the texts, and the distinct words by number."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    split = pc.split_pattern_regex(lower, r"\P{L}+")
    row = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    coded = pc.list_flatten(split).dictionary_encode()
    number, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    real = number != pc.index(words, "").as_py()
    return row[real], number[real], words


def _lattice(table: PieceTable, words: pa.Array):
    """The lattice of the words' parts, and the word of each part."""
    marked = [SPACE + w for w in words.to_pylist()]
    parts = [w[i : i + LONGEST_WORD] for w in marked for i in range(0, len(w), LONGEST_WORD)]
    owner = np.repeat(np.arange(len(marked)), [-(-len(w) // LONGEST_WORD) for w in marked])
    return build(table, *code_points(parts), unknown=table.numbers.max(initial=-1) + 1), owner


def _estimate(table: PieceTable, rounds: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        _, number, words = _words(pa.array(rows["text"], pa.string()))
        lattice, owner = _lattice(table, words)
        count = np.bincount(number, minlength=len(words))[owner]
        word = np.repeat(np.arange(len(owner)), lattice.last - lattice.first + 1)[lattice.source]
        share = np.full(len(table.numbers) + 1, 1 / (len(table.numbers) + 1))
        for _ in range(rounds):
            weight = share[lattice.piece][:, None]
            ahead, behind = lattice.forward(weight)[:, 0], lattice.backward(weight)[:, 0]
            used = ahead[lattice.source] * weight[:, 0] * behind[lattice.target] / ahead[lattice.last][word]
            share = np.bincount(lattice.piece, used * count[word], len(share))
            share = np.maximum(share / max(share.sum(), 1), _FLOOR)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "share": [share.tolist()]})

    return run


def learn_languages(labelled: DataFrame, table: PieceTable, rows_per_language: int = ROWS_PER_LANGUAGE,
                    rounds: int = ROUNDS) -> dict[str, list[float]]:
    """Piece probabilities by language, from at most ``rows_per_language`` rows of each.

    The rows are those with the lowest hashes of ``doc_id`` among all rows that
    have a text and a ``lang``, so the choice doesn't depend on their order.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    counts = labelled.filter("lang IS NOT NULL").groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    # The counts have one row for each language, as the models that every task receives.
    # Twice the wanted share by hash first, so that only few texts are sorted.
    some = usable.join(F.broadcast(counts), "lang").withColumn("draw", draw).filter(F.col("draw") * F.col("rows") <= 2 * rows_per_language)
    order = Window.partitionBy("lang").orderBy("draw", "doc_id", "text")
    chosen = (some.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= rows_per_language)
              .select("lang", "text"))
    models = chosen.groupBy("lang").applyInPandas(_estimate(table, rounds), "lang string, share array<double>")
    return {r["lang"]: r["share"] for r in models.collect()}


class _WordScores:
    """Log probability of words under each language, remembered between batches of a task."""

    def __init__(self, table: PieceTable, shares: np.ndarray):
        self.table, self.shares = table, shares
        self.words, self.scores = pa.array([], pa.string()), np.zeros((0, shares.shape[1]))

    def of(self, words: pa.Array) -> np.ndarray:
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        if len(self.words) + len(new) > _REMEMBERED_WORDS:
            self.words, self.scores, new = self.words[:0], self.scores[:0], words
        if len(new):
            lattice, owner = _lattice(self.table, new)
            ends = np.log(lattice.forward(self.shares[lattice.piece])[lattice.last])
            self.scores = np.concatenate([self.scores, np.add.reduceat(ends, np.flatnonzero(np.diff(owner, prepend=-1)), axis=0)])
            self.words = pa.concat_arrays([self.words, new])
        return self.scores[pc.index_in(words, value_set=self.words).to_numpy(zero_copy_only=False)]


def _verdicts(table: PieceTable, languages: list[str], shares: np.ndarray):
    """Rows of a task in parts, each with the predicted languages and their probabilities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        scores = _WordScores(table, shares)
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                row, number, words = _words(part.column("text"))
                summed = np.zeros((len(part), max(1, len(languages))))
                if len(row) and languages:
                    score = scores.of(words)
                    summed = np.stack([np.bincount(row, column[number], len(part)) for column in score.T], axis=1)
                best = summed.argmax(axis=1)
                sure = 1 / np.exp(summed - summed.max(axis=1, keepdims=True)).sum(axis=1)
                known = np.bincount(row, minlength=len(part)) > 0 if languages else np.zeros(len(part), bool)
                names = np.where(known, np.array([*languages, UNKNOWN_LANGUAGE], dtype=object)[best], UNKNOWN_LANGUAGE)
                yield part, names, np.where(known, sure, 0.0)

    return run


def _learned(labelled: DataFrame, tokenizer_dir: str | None):
    """The verdict function with the languages of ``labelled``."""
    table = PieceTable({p: i for i, p in enumerate(letter_pieces(vocabulary(tokenizer_dir)))})
    models = learn_languages(labelled, table)
    languages = sorted(models)
    return _verdicts(table, languages, np.array([models[x] for x in languages]).T if languages else np.zeros((0, 0)))


def identify_languages(docs: DataFrame, labelled: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row ``(doc_id, lang_pred, score)`` per document.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or lang
    teach nothing.  ``lang_pred`` is the learned language under which the whole
    text is likeliest (of equals, the first by name) and ``score`` its posterior
    probability when all are equally likely at first.  A text that is null or has
    no letter, and any text when nothing was learned, gives ``und`` with score 0.
    Other columns are ignored and repeated rows give repeated results.
    """
    verdicts = _learned(labelled, tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, sure in verdicts(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(sure)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, to measure accuracy on: a fifth, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def identify_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    docs = read_source(spark, data_dir, "documents")
    found = identify_languages(docs, docs.filter(~is_held_out()))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` without the rows whose text shows no language, null and empty texts among them.

    Each row is judged by its text alone and passed on as it is, so a null ``doc_id`` and
    repeated rows stay.
    """
    verdicts = _learned(docs.filter(~is_held_out()), tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, _ in verdicts(batches):
            yield part.filter(pa.array(names != UNKNOWN_LANGUAGE))

    return docs.mapInArrow(run, docs.schema)
