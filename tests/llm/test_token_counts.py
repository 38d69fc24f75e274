"""Attribution against a token-by-token count, and totals of whole texts."""

import tiktoken

from starline.llm import token_counts
from starline.llm.token_counts import PATTERN, count_section_tokens, load_ranks


def direct(encoding, text):
    lines = text.encode().split(b"\n")
    lines = [x + b"\n" for x in lines[:-1]] + ([lines[-1]] if lines[-1] or len(lines) == 1 else [])
    owner = [i for i, line in enumerate(lines) for _ in line]
    counts, at = [0] * len(lines), 0
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        own = owner[at : at + size]
        counts[max(sorted(set(own)), key=own.count)] += 1
        at += size
    return counts


def test_sections_add_up(spark, monkeypatch):
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=load_ranks(), special_tokens={})
    texts = ["one line", "a\n\n\n\nb \n\n c\n", "\n", "é😀\nñandú 你好\n", None, "", "word and more " * 20000, "x\r\n\r\n\r\ny", "<|endoftext|>\n"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, section int")
    rows = count_section_tokens(docs).orderBy("doc_id", "section").collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert [r.n_tokens for r in own] == direct(encoding, text or "")
        assert own[0].start == 0 and own[-1].end == len(text or "")
    assert count_section_tokens(docs.limit(0)).count() == 0
    assert list(token_counts._parts("ab " * 50000))[0].endswith("ab")
