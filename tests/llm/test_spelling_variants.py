import random
import re
from collections import Counter
from zlib import crc32

import pytest

from starline.llm.spelling_variants import count_words, group_variants, near_words, one_edit

SCHEMA = "doc_id long, text string, word string, n int"
LONG = "z" * 1_100_000


def variants(word):
    """All words that one inserted, deleted or replaced letter makes of ``word``."""
    letters = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    out |= {word[:i] + x + word[i + 1 :] for i in range(len(word)) for x in letters}
    out |= {word[:i] + x + word[i:] for i in range(len(word) + 1) for x in letters}
    return out - {word}


def expected(rows):
    counts = Counter()
    for key, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.findall("[a-zÀ-ÿ]+", lower):
            h = crc32(f"{'' if key is None else key}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    form, near = {}, {}
    for w in n:
        near[w] = [v for v in variants(w) if v in n] if len(w) < 100 else []
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def made_up_texts(seed, documents=300):
    """Invented words with slips of the pen, made up for the test."""
    rng = random.Random(seed)
    base = ["".join(rng.choice(["th", "er", "an", "é", "O", "ing", "st", "x"]) for _ in range(rng.randint(3, 7))) for _ in range(60)]
    texts = []
    for _ in range(documents):
        words = rng.choices(base, [1 / (i + 1) for i in range(60)], k=60)
        texts.append(" ".join(rng.choice(sorted(variants(w.lower()))) if rng.random() < 0.1 else w for w in words))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_direct_comparison(spark, seed):
    rows = list(enumerate(made_up_texts(seed)))
    rows += [(5, rows[5][1]), (5, rows[5][1]), (None, rows[6][1]), (900, None), (901, ""), (902, "a 1234 é"),
             (903, ("y" * 60 + " ") * 30 + ("y" * 59 + " ") * 2), (904, LONG + ". " + LONG),
             (906, "lanterns " * 200 + "lantern " * 20 + "lanterm " * 2)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    got = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"]) for r in group_variants(docs).collect())
    want = expected(rows)
    assert got == want
    assert any(len(word) > 1_000_000 for word, *_ in got)
    assert ("lanterm", "lantern", "lanterns") in [r[:3] for r in got]


def test_small_cells_find_the_same_words(spark):
    words = count_words(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(made_up_texts(3, 200))], SCHEMA), least=1)
    whole, split = (sorted(map(tuple, near_words(words, most).collect()), key=repr) for most in (10**9, 20))
    assert whole == split and len(whole) > 500


def test_one_edit():
    assert one_edit(b"abc", b"abd") and one_edit(b"abc", b"abcd") and one_edit(b"bc", b"abc") and one_edit(b"aab", b"ab")
    assert not one_edit(b"abc", b"acb") and not one_edit(b"abc", b"abcde") and not one_edit(b"abcd", b"bcda")


def test_no_documents(spark):
    assert group_variants(spark.createDataFrame([], SCHEMA)).collect() == []
