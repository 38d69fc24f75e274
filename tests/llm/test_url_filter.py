"""Rules, aliases and odd URLs."""

from starline.llm.url_filter import RULES, judge_urls, page_links


def test_rules_and_aliases(spark):
    pages = [
        (1, "http://a.example.net/en/x", ""), (2, "https://X.NET/", ""), (3, "http://x.net", ""),
        (4, "http://www.example.com/de/1?q#f", ""), (5, "http://n.org/fr/1", ""), (6, "http://mynet/", ""),
        (7, "http://other.com/a#top", '<link rel="canonical" href="http://b.net/a">'),
        (8, "http://third.com/", '<META content="0; url=http://other.com/a" http-equiv=refresh>'),
        (9, "http://fourth.com/", "<link href='http://b.net/z' rel=canonical>"),
        (10, "http://fourth.com/2", "<link href='http://fourth.com/' rel=canonical><meta http-equiv='refresh' content='1;url=http://w.org/fr/'>"),
        (11, None, None), (12, "no url", "x"), (12, "no url", "x"), (13, "", None), (14, "http://c.net/b?u=http://n.org/fr/", None),
    ]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(RULES, "decision string, rule_host string, rule_path string")
    rows = judge_urls(docs, rules, page_links(docs)).collect()
    assert sorted(r.page_id for r in rows) == sorted(p[0] for p in pages)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("x.net", "/", "net/", "block")
    assert got[3] == ("x.net", "", None, "allow")
    assert got[4] == ("www.example.com", "/de/1", "example.com/de/", "block")
    assert got[5] == ("n.org", "/fr/1", "org/fr/", "allow")
    assert got[6] == ("mynet", "/", None, "allow")
    assert got[7][2:] == got[8][2:] == (None, "block")
    assert got[9][2:] == got[10][2:] == (None, "allow")
    assert got[11] == got[12] == got[13] == ("", "", None, "allow")
    assert got[14][3] == "block"
    assert judge_urls(docs.limit(0), rules, page_links(docs.limit(0))).count() == 0


def test_relative_and_encoded_link_targets(spark):
    links = {
        "page2.html": "http://a.com/x/page2.html", "../up": "http://a.com/up", "/root?a=1&amp;b=2": "http://a.com/root?a=1&b=2",
        "//bad.net/p": "http://bad.net/p", "https:&#47;&#47;b.net/": "https://b.net/", "?q": "http://a.com/x/y?q",
    }
    page = "http://a.com/x/y"
    rows = [(i, page, f'<link rel="canonical" href="{target}">') for i, target in enumerate(links)]
    rows += [(90, page, '<link rel="canonical" href="http://[bad">'), (91, page, '<link rel="canonical" href="">')]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(map(tuple, page_links(docs).collect())) == sorted((page, to) for to in links.values())
    rules = spark.createDataFrame(RULES, "decision string, rule_host string, rule_path string")
    only = docs.filter("page_id = 3")
    assert [r.verdict for r in judge_urls(only, rules, page_links(only)).collect()] == ["block"]


def test_longer_host_wins_between_equally_long_rules_and_long_urls_pass(spark):
    rules = spark.createDataFrame([("block", "a.com", "/bb"), ("allow", "x.a.com", "/")], "decision string, rule_host string, rule_path string")
    docs = spark.createDataFrame([(1, "http://x.a.com/bb", None), (2, "http://a.com/bb" + "c" * 200_000, None)], "page_id long, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(docs, rules, page_links(docs)).collect()}
    assert got == {1: ("x.a.com/", "allow"), 2: ("a.com/bb", "block")}
