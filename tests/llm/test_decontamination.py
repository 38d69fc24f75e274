"""Hits, items and digests against a direct search."""

import hashlib
import random
import re

from starline.llm.decontamination import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            for window in ([w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []):
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc_id, len(own), len(hit), len(found), digest, bool(hit)


def sample():
    """Invented texts and items: passages whole, cut, recased and spelt with accents, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "Étude", "étude", "ñu", *(f"word{i}" for i in range(60))]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([30, 12, 10, 9, 3, 25, 40])]
    items += [(7, None), (8, " -- "), (9, items[0][1]), (10, "of the"), (10, "and and and of")]
    docs = []
    for i in range(40):
        text = rng.choices(vocabulary, k=rng.choice([0, 5, 40, 120]))
        part = words(rng.choice(items)[1])
        cut = part[rng.randrange(3) :][: rng.choice([8, 9, 11, 40])]
        text[5:5] = [w.upper() if w.isascii() and rng.random() < 0.3 else w for w in cut]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(40, None), (41, ""), (42, "..."), (43, ", " + items[1][1]), (43, ", " + items[1][1]), (44, "the " * 4000)]
    return docs, items


def test_results_equal_direct_search(spark):
    docs, items = sample()
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, items string")
    i = spark.createDataFrame(items, "item_id long, text string")
    result = sorted(tuple(r) for r in find_contamination(d, i).collect())
    assert result == sorted(brute(docs, items))
    clean = {r[0] for r in brute(docs, items) if not r[5]}
    assert {r.doc_id for r in drop_contaminated(d, i).collect()} == clean


def test_empty_tables(spark):
    docs, items = sample()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame(items, "item_id long, text string")
    assert find_contamination(d.limit(0), i).count() == 0
    rows = find_contamination(d, i.limit(0)).collect()
    assert len(rows) == len(docs) and not any(r.contaminated for r in rows)
