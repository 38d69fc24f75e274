"""Prepare a corpus for training: five stages over the table of documents.

Each stage takes the session, the documents that its predecessor kept and the data
folder, and returns the documents it keeps.  ``run`` writes every stage's result as
Parquet under the session's checkpoint folder and reads it back for the next, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starline.llm.decontamination import drop_contaminated
from starline.llm.language_id import drop_unidentified
from starline.llm.piece_sampling import encode_samples
from starline.llm.secret_scan import mask_secrets
from starline.llm.similarity_join import keep_one_of_each_group
from starline.session import run_root
from starline.sources.tables import read_source


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text shows no language."""
    return drop_unidentified(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of exact and near copies."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in the texts."""
    return mask_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as sampled sequences of piece ids."""
    return encode_samples(docs)


STAGES = [
    ("language identification", identify_language),
    ("n-gram Jaccard join", join_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret scan", hide_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded corpus."""
    docs = read_source(spark, sf_dir, "documents")
    root = run_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
