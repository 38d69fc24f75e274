import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starline.llm import collocations as C

SCHEMA = "doc_id long, lang string, text string, phrase string, n int"


def expected(rows, longest, least, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    chosen = {g: a for g, a in f.items() if len(g) > 2 and a >= least}
    inside = {(g[0], *g[i:j]) for g, a in chosen.items() for i in range(1, len(g)) for j in range(i + 2, len(g) + 1)
              if (i, j) != (1, len(g)) and a >= chosen[g[0], *g[i:j]]}
    out = []
    for lang in n:
        scored = []
        for g, a in chosen.items():
            if g[0] == lang and g not in inside:
                cuts = [(1000 * a * n[lang] // (f[g[:k]] * f[lang, *g[k:]]), k) for k in range(2, len(g))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(g[1:]).encode(), f[g[:k]], f[lang, *g[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts(seed, documents=300):
    """Texts of few invented words, some of them always together, made up for the test."""
    rng = random.Random(seed)
    words = ["the", "The", "of", "new york", "city\tof light", "été", "ÉTÉ", "a", "x.", "big apple pie,", "\n", "\x0b", "  ", "9", "über uns allen hier oben noch", " "]
    return [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(documents)]


@pytest.mark.parametrize("seed,least,top", [(1, 100, 2000), (2, 20, 15)])
def test_equals_direct_counts(spark, seed, least, top):
    rows = made_up_texts(seed)
    rows += [rows[0]] * 120 + [(None, None), ("en", ""), ("de", "ein einziges Wort")]
    docs = spark.createDataFrame([(i if i else None, *r, "clash", 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in C.find_collocations(docs, least=least, top=top).collect())
    assert got == expected(rows, 5, least, top)
    assert len(got) > 10


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(C, "_SHARD_BYTES", 300)
    text = " ".join(t for _, t in made_up_texts(4, 100))
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([text, "of the end"])], names=["lang", "text"])
    shards = list(C._shards(iter([batch.slice(0, 1), batch.slice(1)])))
    assert len(shards) > 20
    assert "".join(t for _, texts in shards for t in texts.to_pylist()) == text + "of the end"
    bits = np.full(1, 255, np.uint8)
    counts = Counter()
    for part in C._count_phrases(5, bits)(iter([batch.slice(0, 1), batch.slice(1)])):
        for r in part.to_pylist():
            counts[r["phrase"]] += r["n"]
    direct = Counter()
    for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text)) + ["of the end"]:
        words = re.findall("[^ \t]+", piece)
        direct[""] += len(words)
        direct.update(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    assert counts == direct


def test_merging_counts_holds_each_phrase_once():
    """Peak of Arrow's memory in a process of its own, as it is counted for the whole process."""
    code = """
import numpy as np, pyarrow as pa
from starline.llm.collocations import _merged
def counts():
    for shard in range(6):
        phrase = pa.array([f"made up phrase {i}" for i in range(150_000)])
        yield pa.RecordBatch.from_arrays([pa.repeat("en", 150_000), pa.array(np.full(150_000, 3, np.int32)), phrase,
                                          pa.array(np.ones(150_000, np.int64))], names=["lang", "size", "phrase", "n"])
pa.set_cpu_count(8)
assert sum(len(b) for b in _merged(counts())) == 150_000
print(pa.default_memory_pool().max_memory() >> 20)
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[2])
    assert int(done.stdout) < 90


def test_scores_beyond_64_bits(spark):
    big = 9_000_000_000_000
    counts = spark.createDataFrame([("en", 0, "", big), ("en", 1, "a", big // 3), ("en", 1, "b", big // 7), ("en", 2, "a b", big // 9)],
                                   "lang string, size int, phrase string, n long")
    row = C.score_phrases(counts).first()
    assert row["score"] == 1000 * (big // 9) * big // ((big // 3) * (big // 7))


def test_no_documents(spark):
    assert C.find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
