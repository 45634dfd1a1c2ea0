"""Labelled documents for training, with a part set aside for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents a classifier learns from at most. Labelled documents beyond it add
# little to models of this size; scoring always covers all documents.
TRAINING_DOCUMENTS = 12_000


def id_remainder(modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; decides which documents are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(-1))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                       limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts to learn from: ``text``, ``label`` (0 or 1) and ``fold`` (0 to 4).

    At most about ``limit`` documents, chosen by a hash of the id, so reruns agree.
    Documents that are held out, or whose label is null, are left out; of
    several labels for one id the mean decides, a tie meaning 1.
    """
    usable = (labels.filter(~held_out & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label")))
    share = limit / max(usable.count(), 1)
    chosen = usable.filter(F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "label", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5)).cast("int").alias("fold")))
