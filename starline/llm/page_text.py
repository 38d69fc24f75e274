"""Main text of web pages, with a template learned for each host.

Pages of one host share a template.  All its pages are laid over each other as trees:
blocks with the same tags above them have the same place.  Text that stays the same at
its place is template, a place whose text varies is a slot for content.  The slots
inside the article are the page's text; tags, classes and ids rule out menus, notices,
adverts, forms and reader comments, whose text may vary too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.dom import Node, parse, texts
from starline.llm.wordhash import mix, word_hashes
from starline.session import checkpoint_root
from starline.sources.tables import read_source

LEAST_PAGES = 3
# Outside headings and paragraphs a text of some length is template, though most pages do without it, if this share of a host's pages has it.
REPEATED_SHARE = 0.05
# A heading or paragraph of an article is template only if at least this share of a host's pages has it.
PROSE_SHARE = 0.2
LONG_TEXT_WORDS = 6
# Pages are near copies if so many of their smallest word hashes agree.
SKETCH = 16
AGREEING = 8
BROADCAST_KEYS = 1_000_000
_HOST = r"^[^:/?#]*://([^/?#]*)"
_SALTS = mix(np.arange(1, SKETCH + 1)) | np.uint64(1)
_MARKS = "site long, page long, sketch array<long>, place array<long>, key array<long>, lengthy array<boolean>, prose array<boolean>"


def block_keys(blocks: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each block, by tags and by tags with classes, and a key for its text at each."""
    place = np.array([n.places for n in blocks], dtype=np.uint64).reshape(-1, 2)
    text = [int.from_bytes(blake2b(n.text.encode("utf-8", "replace"), digest_size=8).digest(), "little") for n in blocks]
    return place.view(np.int64), mix(place + mix(np.array(text, dtype=np.uint64))[:, None]).view(np.int64)


def main_text(tree: Node, template: np.ndarray) -> str:
    """The blocks of the page's articles, or of the whole page if it marks none, without noise and template."""
    blocks = [n for n in texts(tree) if not n.noise]
    if len(template):
        known = np.isin(block_keys(blocks)[1], template).any(axis=1)
        blocks = [n for n, k in zip(blocks, known) if not k]
    inside = [n.text for n in blocks if n.article]
    return " ".join(inside or [n.text for n in blocks if 2 * n.linked <= len(n.text)])


def _sketch(text: str) -> np.ndarray:
    words = word_hashes(pa.array([text], pa.string()))[0]
    return np.array([(words * salt).min() for salt in _SALTS] if len(words) else [0] * SKETCH, dtype=np.uint64)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of each page at their places, each place by itself with the key 0, and a sketch of the article."""
    for batch in batches:
        rows = []
        for page in batch.column("html").to_pylist():
            blocks = [n for n in texts(parse(page)) if not n.noise]
            place, key = (x.ravel() for x in block_keys(blocks))
            lengthy = np.repeat(np.array([not (n.article and n.prose) and n.text.count(" ") + 1 >= LONG_TEXT_WORDS for n in blocks], dtype=bool), 2)
            prose = np.repeat(np.array([n.article and n.prose for n in blocks], dtype=bool), 2)
            key, which = np.unique(key, return_index=True)
            every, first = np.unique(place, return_index=True)
            rows.append((_sketch(" ".join(n.text for n in blocks if n.article)).view(np.int64), np.concatenate([place[which], every]),
                         np.concatenate([key, np.zeros(len(every), np.int64)]),
                         np.concatenate([lengthy[which], np.zeros(len(every), bool)]), np.concatenate([prose[which], prose[first]])))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch.column("site"), batch.column("page"), *(pa.array([r[i] for r in rows], pa.list_(kind)) for i, kind in enumerate(kinds))],
            names=["site", "page", "sketch", "place", "key", "lengthy", "prose"])


def _originals(marks: DataFrame) -> DataFrame:
    """Rows ``(site, page, original)`` for near copies: the page with the least hash that shares most of the sketch."""
    sketches = marks.select("site", "page", F.posexplode("sketch").alias("k", "value"))
    firsts = (sketches.groupBy("site", "k", "value").agg(F.min("page").alias("original"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1).drop("n"))
    return (sketches.join(firsts, ["site", "k", "value"]).groupBy("site", "page", "original").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= AGREEING).groupBy("site", "page").agg(F.max_by("original", F.struct("n", "original")).alias("original")))


def learn_templates(pages: DataFrame) -> DataFrame:
    """Rows ``(site, template)`` from all of ``pages (site, page, html)``: keys of the texts that are template.

    Template is what most pages with its place have in common; of an article's headings
    and paragraphs only what a fifth of the host's pages has.  A text of six words or
    more that stands in no heading or paragraph of an article is also template if one in
    twenty of the host's pages has it.  Near copies would make an article's own headings and paragraphs look constant, so for
    these they count as one page.
    """
    marks = pages.mapInArrow(_marks, _MARKS).dropDuplicates(["site", "page"]).checkpoint()
    counts = (marks.join(_originals(marks), ["site", "page"], "left")
              .select("site", "page", "original", F.explode(F.arrays_zip("place", "key", "lengthy", "prose")).alias("m"))
              .withColumn("of", F.when(F.col("m.prose"), F.coalesce("original", "page")).otherwise(F.col("page")))
              .groupBy("site", "m.place", "m.key", "m.lengthy", "m.prose").agg(F.count_distinct("of").alias("n"), F.count(F.lit(1)).alias("pages"))
              .filter(F.col("n") >= LEAST_PAGES))
    everywhere = F.max(F.when(F.col("key") == 0, F.col("n"))).over(Window.partitionBy("site", "place"))
    pages_of_site = F.max(F.when(F.col("key") == 0, F.col("pages"))).over(Window.partitionBy("site"))
    # A few copies always go unrecognised; they must not make a much copied text template.
    return (counts.withColumn("everywhere", everywhere).withColumn("site_pages", pages_of_site).filter((F.col("key") != 0) & (10 * F.col("n") >= F.col("pages")))
            .filter((2 * F.col("n") > F.col("everywhere")) & (~F.col("prose") | (F.col("n") >= PROSE_SHARE * F.col("site_pages"))) | F.col("lengthy") & (F.col("n") >= REPEATED_SHARE * F.col("site_pages")))
            .groupBy("site").agg(F.collect_set("key").alias("template")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(parse(page), np.array(template or [], dtype=np.int64))
                 for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row ``(page_id, url, text, n_chars)`` per page.

    A template is learned from all distinct pages of a host, three at least, and taken
    out of every page of the host, its articles included: a notice that most articles
    repeat word for word goes, a heading or paragraph that fewer share stays.  Character
    references are decoded, white space in a block becomes one space, and blocks are
    joined in page order by one space.  A null or empty page has an empty text, a page
    without a host no template.  Other columns are ignored; repeated rows give repeated
    results.
    """
    checkpoint_root(pages.sparkSession)
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.when(host.isNotNull(), F.xxhash64(host)).alias("site"))
    templates = learn_templates(pages.filter("site is not null and html is not null").select("site", F.xxhash64("html").alias("page"), "html"))
    templates = templates.checkpoint()
    # Templates of few hosts are sent to every task, so that the pages need no shuffle.
    if (templates.agg(F.sum(F.size("template") + 1)).first()[0] or 0) <= BROADCAST_KEYS:
        templates = F.broadcast(templates)
    return (pages.join(templates, "site", "left").select("page_id", "url", "html", "template")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def extract_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_source(spark, data_dir, "pages"))
