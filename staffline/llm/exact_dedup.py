"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest. New data is reduced
to one entry per digest, entries already indexed are removed by a sort-merge
anti-join, and the rest are appended. Only digests and ids are shuffled, never
texts. Everything runs on DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .common import attach_group, read_table, saved

EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents),
g AS (SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY text_sha256)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM d JOIN g USING (text_sha256)
"""


class DigestIndex:
    """A table of known digests: ``digest``, ``keep_id`` (the id that stays for it), ``group_size``, ``added_in`` (run).

    ``path`` is a folder shared by all executors. An index written earlier is
    opened by naming its folder and its number of buckets again. Size buckets so
    that one fits an executor's sort: about 48 bytes per distinct text.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, group_size BIGINT,
                      added_in STRING)
                      USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                      LOCATION '{path}'""")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        """Add entries whose digests are not indexed yet, one file per bucket."""
        (entries.select("digest", "keep_id", "group_size", "added_in").repartition(self.buckets, "digest")
         .write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Decide for each row of ``docs`` whether it stays, and add the new texts to ``index``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Within the new data the row with the largest id
    stays; a text indexed by an earlier run stays with the id stored then, and
    ``group_size`` is the number of its copies in the run that added it. A null
    text counts as empty and null ids rank lowest. Of rows that repeat both id and
    text exactly one is kept. Other columns are ignored. An empty table gives an
    empty result.
    """
    run = uuid.uuid4().hex
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)).alias("digest"))
    copies = saved(rows.groupBy("digest", "doc_id").agg(F.count("*").alias("copies")), "digest-rows")
    groups = saved(copies.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("rows")),
                   "digest-groups")
    fresh = groups.join(index.entries().select("digest").hint("merge"), "digest", "left_anti")
    index.append(fresh.select("digest", "keep_id", F.col("rows").alias("group_size"), F.lit(run).alias("added_in")))
    indexed = saved(groups.select("digest", "rows").join(index.entries().hint("merge"), "digest"), "indexed-digests")
    first_copy = (F.col("added_in") == run) & F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return (attach_group(copies, indexed, "digest", "rows")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select("doc_id", "keep_id", "group_size", first_copy.alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, through a new digest index."""
    docs = read_table(spark, tables_dir, "documents")
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"),
                        docs.schema["doc_id"].dataType.simpleString())
    return deduplicate(docs, index)
