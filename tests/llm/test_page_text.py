"""Main text of small pages written for the test."""

import random

from starline.llm.dom import match_trees, parse
from starline.llm.page_text import extract_text


def page(title, body, extra=""):
    return (f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/x'>{title} menu</a></li></ul></nav><!-- <p>no</p> --><div class=\"ad\">Buy {title}</div>"
            f"<article><h1>{title}</h1><div>Read in five minutes</div>{body}{extra}</article><footer>&copy; {title}</footer></body></html>")


def test_template_noise_and_markup_go(spark):
    rows = [(i, f"http://a.example/{i}", page(f"T{i}", f"<p>One &amp; <b>t</b>wo {i}<br>three<p>four\n  {i}")) for i in range(8)]
    rows += [
        (20, "http://b.example/", page("Lone", "<p>text", '<div class="comments"><p>First!</p></div><form>Name</form>')),
        (21, "http://c.example/", "<div id=menu>Menu</div><div>Plain &eacute;t&eacute;</div><div><a href=x>Other page</a></div>"),
        (22, None, "no markup < 3 &am"), (23, "http://d.example/", None), (24, "x", ""), (24, "x", ""),
        (25, "http://e.example/", "<article><p>cut <a href='"), (26, "http://e.example/", "<article>" + "<p>word " * 20000),
        (27, "http://e.example/", "<div>" * 3000 + "deep"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    out = extract_text(docs).collect()
    got = {r.page_id: r.text for r in out}
    assert len(out) == len(rows) and all(r.n_chars == len(r.text) for r in out)
    for i in range(8):
        assert got[i] == f"T{i} One & two {i} three four {i}"
    assert got[20] == "Lone Read in five minutes text"
    assert got[21] == "Plain été"
    assert got[22] == "no markup < 3 &am"
    assert got[23] == got[24] == ""
    assert got[25] == "cut"
    assert got[26] == " ".join(["word"] * 20000)
    assert got[27] == "deep"
    assert extract_text(docs.limit(0)).count() == 0


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_template_comes_from_all_pages_of_a_host(spark):
    rng = random.Random(1)
    rare, other = "Call our desk for help with this page", "Second layout"
    rows, want = [], {}
    for i in range(200):
        own = words(rng, 12000 if i % 20 == 0 else 20)
        extra = f"<div>{rare}</div>" if i % 10 == 0 else f"<section class='b'><div>{other}</div></section>" if i % 10 == 1 else ""
        rows.append((i, f"http://a.example/{i}", f"<article><p>{own}</p>{extra}</article>"))
        want[i] = own
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == want


def test_repeated_notice_in_articles_goes_and_copied_articles_stay(spark):
    rng = random.Random(2)
    notice = "All rights in this story are reserved"
    copied = [words(rng, 30) for _ in range(3)]
    rows, want = [], {}
    for i in range(60):
        own = [*copied, words(rng, 3)] if i % 2 else [words(rng, 30), words(rng, 30)]
        rows.append((i, f"http://a.example/{i}", "<article>" + "".join(f"<p>{p}</p>" for p in [*own, notice]) + "</article>"))
        want[i] = " ".join(own)
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == want


def test_tree_matching_aligns_in_order():
    a = parse("<div><p>same</p><p>old</p></div>")
    b = parse("<div><h2>new</h2><p>same</p><p>young</p></div>")
    assert {(x.text, y.text) for x, y in match_trees(a, b)} == {("same", "same"), ("old", "young")}


def test_names_of_elements_around_the_article_hide_nothing(spark):
    text = "<h1>Head</h1><p>Body text"
    comments = "<ol class='comment-list'><li><article class='comment'><p>First!</p></article></li></ol>"
    rows = [
        f"<body class='post has-sidebar'><div class='sidebar-left'>Side</div><article>{text}</article></body>",
        f"<body><article class='post comments-open'>{text}</p></article>{comments}</body>",
        f"<div class='layout sidebar'><div class='menu'>Menu</div><main><div>{text}</div></main></div><div class='ad-box'>Buy</div>",
        f"<div class='page no-menu'><article>{text}</article></div><div id='main-footer'>Foot</div>",
        f"<div class='banner'><h1>Site</h1></div><article>{text}</article><aside><article><h1>Other</h1></article></aside>",
    ]
    docs = spark.createDataFrame([(i, None, r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    assert [r.text for r in extract_text(docs).orderBy("page_id").collect()] == ["Head Body text"] * len(rows)


def test_sentence_that_some_articles_share_stays(spark):
    rng = random.Random(3)
    shared = "Seven words that a few articles share"
    rows, want = [], {}
    for i in range(120):
        own = [words(rng, 5), *([shared] if i % 10 == 0 else []), words(rng, 25)]
        tag = "h2" if i % 20 == 0 else "p"
        rows.append((i, f"http://a.example/{i}", "<article>" + "".join(f"<{tag}>{p}</{tag}>" for p in own) + "</article>"))
        want[i] = " ".join(own)
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == want
