"""Segmentation sums against brute force, held-out accuracy and odd texts."""

import os

import numpy as np

from starline.llm.language_id import identify_languages, is_held_out
from starline.llm.lattice import PieceTable, build, code_points


def brute(word, share):
    return 1.0 if not word else sum(
        p * brute(word[len(piece):], share) for piece, p in share.items() if word.startswith(piece))


def test_forward_sums_every_segmentation():
    share = {"a": 0.3, "b": 0.2, "ab": 0.1, "ba": 0.15, "aba": 0.05, "c": 0.2}
    words = ["a", "abab", "cabba", "bababac"]
    lattice = build(PieceTable({p: i for i, p in enumerate(share)}), *code_points(words))
    weight = np.array(list(share.values()))[lattice.piece][:, None]
    expected = [brute(w, share) for w in words]
    assert np.allclose(lattice.forward(weight)[lattice.last, 0], expected)
    assert np.allclose(lattice.backward(weight)[lattice.first, 0], expected)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = identify_languages(docs, docs.filter(~is_held_out()))
    held = found.join(docs.select("doc_id", "lang"), "doc_id").filter(is_held_out()).collect()
    assert len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_texts(spark):
    rows = [(1, "the house of the king", "en", 0), (2, "das haus und der hof", "de", 0), (3, None, "en", 0),
            (4, "", None, 0), (5, "12 34 !", "de", 0), (6, "der und das " * 20000, None, 0), (6, "der", None, 0),
            (7, "th" * 5000, None, 0), (8, "你好", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = [tuple(r) for r in identify_languages(docs, docs).select("doc_id", "lang_pred").collect()]
    got = dict(found)
    assert len(found) == len(rows)
    assert got[1] == "en" and got[2] == "de" and got[6] == "de" and got[8] in ("en", "de")
    assert {got[3], got[4], got[5]} == {"und"}
    empty = docs.limit(0)
    assert identify_languages(empty, empty).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}
