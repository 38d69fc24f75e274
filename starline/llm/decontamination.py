"""Benchmark decontamination: which documents hold passages of benchmark items.

An item's windows are its runs of ten words.  A window lies in a document only if
its rarest word does, so that one word is the whole prefix a match must share:
document words are joined with the windows' rarest words, positions rule out
windows that would stick out of the text, and only then is a window compared word
for word.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.session import checkpoint_root
from starline.sources.tables import read_source

WINDOW = 10
# Up to this many windows (about 100 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are digits, ASCII letters and all characters beyond ASCII.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _small(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def _words(text: Column) -> Column:
    """The text's words and a last empty one; a text that begins with a gap has an empty first one too."""
    return F.split(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), _GAP)


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows with the ids of their items: ``(words, items)``."""
    words = F.filter(_words(_small(F.col("text"))), lambda w: w != "")
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("all")).filter("size(all) > 0")
            .select("item_id", "all", F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))).alias("at"))
            .select("item_id", F.slice("all", F.col("at"), size).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items")))


def _if_small(table: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(table) if small else table


def _rarest_words(docs: DataFrame, windows: DataFrame, small: bool) -> DataFrame:
    """Each window with its rarest word over all documents and that word's place: ``(rare, offset, length, window, items)``."""
    placed = windows.select("words", "items", F.posexplode("words").alias("offset", "word")).withColumn("word", F.lower("word"))
    counts = (docs.select(F.explode_outer(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
              .join(_if_small(placed.select("word").distinct(), small), "word", "left_semi")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")
    return (placed.join(counts, "word", "left").groupBy("words").agg(F.min(rank).alias("r"), F.first("items").alias("items"))
            .filter("r.n > 0")  # a window with a word that no document has lies in none
            .select(F.col("r.word").alias("rare"), F.col("r.offset").alias("offset"), F.size("words").alias("length"),
                    F.array_join("words", " ").alias("window"), "items"))


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` per document.

    ``n_hit`` counts the document's words inside any occurrence of a window,
    ``n_items`` the items with such a window, and ``items_sha256`` digests their
    sorted ids.  Capital ASCII letters equal small ones.  An item with fewer than
    ``size`` words is one window; a null or wordless one is none, and a null or
    wordless document has no words.  Items without an id still count as hits.
    Other columns are ignored; repeated rows give repeated results.
    """
    checkpoint_root(docs.sparkSession)
    windows = item_windows(items, size).checkpoint()
    small = windows.count() <= BROADCAST_WINDOWS
    # The documents' last, empty word finds the entry '' and so keeps one row for each document.
    end = docs.sparkSession.range(1).select(F.lit("").alias("rare"), F.lit(0).alias("offset"),
                                            F.lit(1).alias("length"), F.lit("").alias("window"), F.array().cast("array<string>").alias("items"))
    prefixes = _rarest_words(docs, windows, small).unionByName(end).checkpoint()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("own"))
    found = (
        texts.select("doc_id", "text_hash", "own", F.posexplode_outer("own").alias("place", "word"))
        .join(_if_small(prefixes, small), F.lower("word") == F.col("rare"))
        .withColumn("start", F.col("place") - F.col("offset"))
        .filter((F.col("rare") != "") | (F.col("place") == F.size("own") - 1))
        .filter((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("own")))
        # Compared as joined text: functions on single elements would copy all words of a text for each of them.
        .filter(_small(F.array_join(F.slice("own", F.greatest(F.col("start") + 1, F.lit(1)), F.col("length")), " ")) == F.col("window"))
        .select("doc_id", "text_hash", "items", "start", "length", (F.col("rare") == "").alias("last"),
                (F.size("own") - 1 - ((F.col("own")[0] == "") & (F.size("own") > 1)).cast("int")).alias("n_words")))
    spans = F.sort_array(F.collect_set(F.when(~F.col("last"), F.struct("start", (F.col("start") + F.col("length")).alias("end")))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
        lambda a, s: F.struct(F.greatest(a["reach"], s["end"]).alias("reach"),
                              (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["reach"]), F.lit(0))).alias("n")),
        lambda a: a["n"].cast("long"))
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.sum(F.col("last").cast("int")).alias("copies"), F.max("n_words").cast("long").alias("n_words"),
        spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (per_text.withColumn("n_hit", covered).select(
        "doc_id", F.coalesce("n_words", F.lit(0).cast("long")).alias("n_words"), "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))


def find_contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item.

    A row is judged by its own text, also if its ``doc_id`` is null or that of other rows;
    rows without text stay.
    """
    named = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")
    bad = find_contamination(named, items).filter("contaminated").select(
        F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.hash").alias("_hash")).distinct().checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(broadcast_if_bounded(bad), same, "left_anti")
