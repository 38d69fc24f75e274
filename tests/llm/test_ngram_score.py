"""Scores against a direct count."""

import math
import random
from collections import Counter

import pytest

from starline.llm import ngram_score
from starline.llm.ngram_score import score_documents


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_direct_count(spark, order):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "The", "of", "é", *(f"w{i}" for i in range(30))], k=rng.choice([1, 2, 30, 300]))) for _ in range(40)]
    rows = list(enumerate(texts)) + [(50, None), (51, ""), (52, " \n"), (53, "the of the"), (53, "the of the"), (54, "w1 " * 30000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    words = [((t or "").lower().split(), d) for d, t in rows]
    seen = Counter(tuple(ws[i : i + n]) for ws, _ in words for n in range(1, order + 1) for i in range(len(ws) - n + 1))
    total = sum(len(ws) for ws, _ in words)

    def score(before, word):
        """The word's score after ``before``, where None stands for a word that the text lacks."""
        if not before:
            return seen[(word,)] / total
        if seen[(*before, word)]:
            return seen[(*before, word)] / seen[before]
        return 0.4 * score(before[1:], word)

    want = []
    for ws, d in words:
        padded = [None] * (order - 1) + ws
        want.append((d, len(ws), sum(math.log(score(tuple(padded[i : i + order - 1]), w)) for i, w in enumerate(ws))))
    got = sorted(tuple(r) for r in score_documents(docs, order=order).collect())
    assert [g[:2] for g in got] == [w[:2] for w in sorted(want)]
    assert all(math.isclose(g[2], w[2], rel_tol=1e-9, abs_tol=1e-9) for g, w in zip(got, sorted(want)))
    assert score_documents(docs.limit(0)).count() == 0


def test_document_without_id_keeps_its_own_score(spark):
    docs = spark.createDataFrame([(None, "a b c a b d"), (0, "a b c a b d"), (0, "c d")], "doc_id long, text string")
    rows = score_documents(docs).collect()
    assert sorted((r.doc_id is None, r.n_words) for r in rows) == [(False, 2), (False, 6), (True, 6)]
    assert len({round(r.log_score, 9) for r in rows if r.n_words == 6}) == 1


def test_answers_do_not_multiply_with_texts(spark):
    texts = [(i, i, f"the same words in every text but w{i}") for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text_hash long, text string").coalesce(1)
    dealt = docs.mapInArrow(ngram_score._deal(3, 0, 1, 8), ngram_score._SHARE)
    answers = dealt.groupBy("share").applyInArrow(ngram_score._score_share, f"{ngram_score._PIECE}, score binary")
    assert answers.count() == dealt.count() == 8
    assert answers.groupBy("piece").applyInArrow(ngram_score._score_piece, "doc_id long, text_hash long, score double").count() == 2000
