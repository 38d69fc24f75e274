from zlib import crc32

from pyspark.sql import functions as F

from starline.llm.sharding import shard_documents, shard_of, write_shards

SCHEMA = "doc_id long, text string, shard string, size int"


def place(docs):
    return [r.asDict() for r in shard_documents(docs).collect()]


def test_every_document_has_one_place(spark):
    rows = [(i, "é" * (i % 5), "x", 0) for i in range(2000)] + [(7, "éé", "x", 0), (7, "éé", "x", 0), (None, None, None, None)]
    got = place(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert sorted((r["doc_id"], r["size"]) for r in got if r["doc_id"] is not None) == sorted((i, 2 * len(t) + 1) for i, t, *_ in rows[:-1])
    assert [(r["size"], r["text_crc32"]) for r in got if r["doc_id"] is None] == [(1, 0)]
    assert {r["text_crc32"] for r in got if r["doc_id"] == 8} == {crc32("ééé".encode())}
    for shard in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
        assert 180 < len(slots) < 330
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == 1


def test_a_new_shard_takes_rows_only_into_itself(spark):
    got = place(spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text")))
    moved = [r for r in got if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {8}
    assert 240 < len(moved) < 430
    again = spark.range(3000).select("id", shard_of(F.col("id"), {i: 1.0 for i in range(9)}).alias("shard"))
    assert {(r["doc_id"], r["grown_shard"]) for r in got} == {tuple(r) for r in again.collect()}


def test_shares_follow_the_weights(spark):
    share = spark.range(20000).groupBy(shard_of(F.col("id"), {3: 1.0, 5: 3.0}).alias("s")).count()
    counts = dict(map(tuple, share.collect()))
    assert set(counts) == {3, 5} and 4700 < counts[3] < 5300


def test_empty_table(spark):
    assert place(spark.createDataFrame([], SCHEMA)) == []


def test_written_shards_hold_all_rows(spark, tmp_root):
    docs = spark.range(500).select(F.col("id").alias("doc_id"))
    write_shards(docs, f"{tmp_root}/shards", "doc_id", {0: 1.0, 1: 1.0}, files=2)
    back = spark.read.parquet(f"{tmp_root}/shards")
    assert sorted(r["doc_id"] for r in back.collect()) == list(range(500))
    assert all(r["shard"] == r["now"] for r in back.withColumn("now", shard_of(F.col("doc_id"), {0: 1.0, 1: 1.0})).collect())
