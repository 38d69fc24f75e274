"""Round trips, distinct samples, and their frequencies against enumerated segmentations."""

from collections import Counter

import numpy as np
import pyarrow as pa

from starline.llm.piece_sampling import _Choices, _encode_texts, decode, encode_samples, sampling_pieces


def segmentations(text, pieces):
    if not text:
        yield (), 1.0
    for number, (piece, weight) in enumerate(pieces):
        if text.startswith(piece):
            for rest, w in segmentations(text[len(piece):], pieces):
                yield (number, *rest), weight * w


def test_frequencies_follow_sampling_without_replacement():
    names = ["▁", "a", "b", "ab", "▁a", "ba", "bab"]
    pieces = sampling_pieces(names)
    all_ways = dict(segmentations(" abab b", [(n.replace("▁", " "), w) for n, w in zip(names, pieces.weight)]))
    total = sum(all_ways.values())
    chance = {s: w / total for s, w in all_ways.items()}
    runs = 20000
    part = pa.RecordBatch.from_pydict({"key": np.arange(runs), "seed": np.arange(runs), "text": ["abab b"] * runs})
    out = _encode_texts(_Choices(pieces), 2, part).to_pydict()
    drawn = {}
    for key, ids in zip(out["key"], out["pieces"]):
        drawn.setdefault(key, []).append(tuple(ids))
    assert all(len(set(d)) == 2 for d in drawn.values())
    first, second = (Counter(d[i] for d in drawn.values()) for i in (0, 1))
    for s, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != s)
        assert abs(first[s] / runs - p) < 0.015
        assert abs(second[s] / runs - after) < 0.015
    # Weighting each drawn segmentation by its inclusion chance gives unbiased sums.
    weight = np.exp(np.array(out["log_prob"]) - np.array(out["log_inclusion"]))
    assert abs(weight.sum() / runs - 1) < 0.02


def test_pieces_fit_anywhere_in_a_long_run():
    pieces = sampling_pieces(["▁", "a", "b", "ab"])
    space, a, b, ab = np.log(pieces.weight)
    for pairs in (20, 3000):
        part = pa.RecordBatch.from_pydict({"key": np.arange(50), "seed": np.arange(50), "text": ["ab" * pairs] * 50})
        out = _encode_texts(_Choices(pieces), 1, part).to_pydict()
        whole = np.zeros(pairs)
        for ids, log_prob in zip(out["pieces"], out["log_prob"]):
            n = Counter(ids)
            want = n[1] * a + n[2] * b + n[3] * ab - pairs * np.logaddexp(ab, a + b)
            assert np.isclose(log_prob, want)
            whole += [i == 3 for i in ids if i in (1, 3)]
        assert whole.min() > 25


def test_round_trip_of_odd_texts(spark):
    texts = ["The house", " two  spaces ", "a\tb\nc", "ñandú 你好 😀 ▁ x", "", None, "a", "word " * 9000, "x" * 20000, "<s> <0x41>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sample int")
    encoded = encode_samples(docs, samples=3)
    rows = decode(encoded).collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert {r.text for r in own} == {text or ""}
        assert len({tuple(r.pieces) for r in own}) == len(own)
        assert len(own) == 3 or len(text or "") < 6
    again = encode_samples(docs.repartition(3), samples=3).collect()
    assert {(r.doc_id, r.sample, tuple(r.pieces)) for r in again} == {(r.doc_id, r.sample, tuple(r.pieces)) for r in rows}
    assert encode_samples(docs.limit(0)).count() == 0
