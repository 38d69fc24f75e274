"""Secret scanning, with a verdict on each secret from who holds it.

Patterns find candidates in every text.  Whether a candidate is live shows only
over the whole corpus: an example password or a test key is copied by many owners,
while a real credential stays with one.  So the candidates' hashes are counted by
distinct owners and documents, and each candidate is judged by its counts.  A
looser pattern, too weak to report on its own, adds strings that look random and
belong to a single owner.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.sources.tables import read_source

# The kinds in order of report, with the group that holds the secret itself and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # 24 or more letters and digits of which some are digits, some capital and some small.
    "opaque": (r"\b(?=[A-Za-z]*[0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]{24,}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
# A secret that this many owners hold is an example that was copied around.
COPIED_OWNERS = 3
MASK = "[secret]"

_SPAN = "array<struct<start:int,kind:int,end:int,hash:string>>"


def _spans(text: Column, order: int, kind: str) -> Column:
    """The kind's matches in a text, placed by the lengths of the matches and of what lies between them."""
    pattern, group, least = PATTERNS[kind]
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(between.alias("gap"), whole.alias("whole"), value.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"),
                        F.sha2(part["value"].cast("binary"), 256).alias("hash"))
        keep = F.coalesce(F.char_length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, empty, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``: all pattern matches by start, then kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.concat(*[_spans(text, order, kind) for order, kind in enumerate(PATTERNS)])
    return docs.withColumn("spans", F.array_sort(found))


def judge_secrets(candidates: DataFrame, owner: str = "source") -> DataFrame:
    """One row ``(hash, n_owners, n_docs, verdict)`` per distinct secret.

    ``candidates`` has ``doc_id``, ``spans`` and the owner column; no owner counts as
    one owner of its own.  The verdict is ``example`` from COPIED_OWNERS owners on,
    ``live`` for a single owner, else ``shared``.
    """
    held = candidates.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                             F.explode("spans.hash").alias("hash"))
    per_owner = held.groupBy("hash", "owner", "doc_id").agg(F.lit(1).alias("one")).groupBy("hash", "owner").agg(
        F.sum("one").alias("docs"))
    return per_owner.groupBy("hash").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("docs").alias("n_docs")).withColumn(
        "verdict", F.when(F.col("n_owners") >= COPIED_OWNERS, "example").when(F.col("n_owners") == 1, "live").otherwise("shared"))


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Rows ``(doc_id, text_hash, secrets)`` for the documents that hold secrets.

    ``secrets`` is an array of ``(start, kind, end, hash, n_owners, n_docs, verdict)``.
    Positions count code points from 0, ends exclusive.  Matches of the base kinds are
    always listed; an ``opaque`` string is listed only if it has one owner and is no
    part of another match.  ``text_hash`` tells rows of one ``doc_id`` apart; rows
    repeated in full give one row and count once.
    """
    found = find_candidates(docs.select("doc_id", F.col(owner).alias("owner"), "text"))
    some = found.filter("size(spans) > 0").select("doc_id", F.xxhash64("text").alias("text_hash"), "owner", "spans")
    rows = some.select("doc_id", "text_hash", F.explode("spans").alias("s")).select("doc_id", "text_hash", "s", "s.hash")
    judged = (rows.join(judge_secrets(some, "owner"), "hash")
              .groupBy("doc_id", "text_hash")
              .agg(F.array_sort(F.collect_set(F.struct("s.start", "s.kind", "s.end", "s.hash", "n_owners", "n_docs", "verdict"))).alias("all")))
    opaque = F.lit(list(PATTERNS).index("opaque"))
    listed = F.filter("all", lambda s: (s["kind"] != opaque) | ((s["verdict"] == "live") & ~F.exists(
        "all", lambda o: (o["kind"] != opaque) & (o["start"] < s["end"]) & (s["start"] < o["end"]))))
    return judged.select("doc_id", "text_hash", listed.alias("secrets"))


def _with_secrets(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``docs``, which has ``_text_hash``, with the secrets found in each row; null where there are none."""
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("secrets").alias(name))
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (docs["_text_hash"] == F.col("_hash")), "left").drop("_id", "_hash")


def secret_digests(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Counts and span digests per document, and how many secrets each verdict has.

    ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_example)``; a
    span is written ``kind:start:end`` and the digest covers the base kinds only.
    """
    names = F.array(*[F.lit(k) for k in PATTERNS])
    found = _with_secrets(docs.select("doc_id", F.xxhash64("text").alias("_text_hash")), scan_secrets(docs, owner), "secrets")

    def count(field: str, value) -> Column:
        own = F.size(F.filter("secrets", lambda s: s[field] == value))
        return F.when(F.col("secrets").isNull(), 0).otherwise(own).cast("long")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *[count("kind", k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)],
        F.sha2(F.coalesce(written(base), F.lit("")).cast("binary"), 256).alias("base_sha256"), F.coalesce(written(F.col("secrets")), F.lit("")).alias("spans"),
        count("verdict", "live").alias("n_live"), count("verdict", "example").alias("n_example"))


def secret_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, judged by how many sources hold them."""
    return secret_digests(read_source(spark, data_dir, "documents"))


def mask_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``docs`` with every secret but copied examples replaced by ``[secret]``; ``n_chars``, if present, follows."""
    columns = docs.columns
    found = _with_secrets(docs.withColumn("_text_hash", F.xxhash64("text")), scan_secrets(docs, owner), "_secrets")
    hidden = F.filter("_secrets", lambda s: s["verdict"] != "example")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, s: Column) -> Column:
        # A secret that overlaps the one before it only lengthens what is hidden.
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when((s["start"] < state["at"]) & (state["at"] > 0), state["text"])
                        .otherwise(F.concat(state["text"], gap, F.lit(MASK))).alias("text"))

    masked = F.aggregate(hidden, start, step, lambda state: F.concat(
        state["text"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text"))))
    result = found.withColumn("text", F.when(F.size(hidden) > 0, masked).otherwise(F.col("text")))
    if "n_chars" in columns:
        result = result.withColumn("n_chars", F.when(F.size(hidden) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return result.select(*columns)
