"""Linked groups against a brute-force comparison of all pairs."""

import random
import re

from starline.llm.similarity_join import keep_one_of_each_group, link_documents


def brute(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {(d, len(sets[d]), root(d)) for d in sets}


def sample_rows():
    """Invented texts: chains of ever further edited copies, shared passages, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    texts = []
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([6, 30, 80, 200]))
        if rng.random() < 0.5:
            text = text[:10] + passage + text[10:]
        for _ in range(rng.choice([1, 1, 3, 12])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
    texts += [None, "", " \n ", "One two", "one  TWO", "one two three", "É a b c d e", "é a b c d e", "x " * 3000]
    rng.shuffle(texts)
    return [(7 * i + 1, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, size int, component string")
    result = {tuple(r) for r in link_documents(docs).select("doc_id", "n_shingles", "component_id").collect()}
    assert result == brute(rows)


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in keep_one_of_each_group(docs).collect()}
    assert kept == {group for _, _, group in brute(rows)}
