"""From raw documents to token files, in five stages.

Each stage gets the documents that the one before kept, written as Parquet between
them: bad pages go, one document of each near-duplicate class stays, documents that
quote benchmarks go, sources are mixed to their weights, and what is left is written as packed token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import read_table, saved
from staffline.llm.decontamination import clean_documents
from staffline.llm.labelled import id_remainder, training_documents
from staffline.llm.mixing import cyclic_weights, mix
from staffline.llm.near_duplicates import distinct_documents
from staffline.llm.quality import HELD_OUT_REMAINDER, score_quality
from staffline.llm.token_files import token_digests


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    training = training_documents(docs, read_table(spark, sf_dir, "labels"), "quality",
                                  id_remainder(5) == HELD_OUT_REMAINDER)
    rows = docs.select("text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return score_quality(rows, training, ["row"]).filter("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return distinct_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not quote the benchmark."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources meet their weights."""
    return mix(docs, cyclic_weights())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token files, described document by document."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
