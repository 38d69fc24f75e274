"""The whole corpus preparation on a small folder; all texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from starline.llm.decontamination import drop_contaminated
from starline.llm.language_id import drop_unidentified
from starline.llm.piece_sampling import decode
from starline.llm.similarity_join import keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "house", "river", "walks", "under", "stone", "bright", "and", "king"]) for _ in range(words))


def corpus(spark):
    item = prose(100, 12)
    texts = {1: prose(1), 2: prose(1) + " end", 3: prose(3), 4: prose(4) + " " + item + " " + prose(5), 5: None, 6: "", 7: "1234 !",
             8: prose(8) + " password = Zx81kQpW92LmNb7 " + prose(9)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    nameless = [(None, prose(11), "en", "s", 1), (None, prose(11), "en", "s", 1), (None, item, "en", "s", 1)]
    docs = spark.createDataFrame(rows + [rows[2]] + nameless, SCHEMA)
    return docs, spark.createDataFrame([("q1", item)], "item_id string, text string")


def test_all_stages(spark, tmp_root):
    docs, items = corpus(spark)
    docs.write.parquet(f"{tmp_root}/documents.parquet")
    items.write.parquet(f"{tmp_root}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, tmp_root)
    texts = decode(encoded.filter("sample = 1")).select("doc_id", "text").collect()
    assert sorted((r.doc_id or 0) for r in texts) == [0, 1, 3, 8]
    by_id = {r.doc_id: r.text for r in texts}
    assert by_id[1] == prose(1) and by_id[None] == prose(11)
    assert "Zx81kQpW92LmNb7" not in by_id[8] and by_id[8].startswith(prose(8))


def test_stages_keep_rows_without_an_id(spark):
    docs, items = corpus(spark)
    ids = lambda kept: sorted((r.doc_id or 0) for r in kept.select("doc_id").collect())
    assert ids(drop_unidentified(docs)) == [0, 0, 0, 1, 2, 3, 3, 4, 8]
    assert drop_unidentified(docs).schema == docs.schema
    assert ids(keep_one_of_each_group(docs)) == [0, 0, 1, 3, 4, 5, 6, 7, 8]
    assert ids(drop_contaminated(docs, items)) == [0, 0, 1, 2, 3, 3, 5, 6, 7, 8]
    for stage in (drop_unidentified, keep_one_of_each_group, lambda d: drop_contaminated(d, items)):
        assert stage(docs.limit(0)).count() == 0
        assert stage(docs.withColumn("rows", F.lit(1))).columns == [*docs.columns, "rows"]
