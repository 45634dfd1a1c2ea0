"""Mixing sources to target weights by repeating and thinning documents.

Sizes are summed per source, each source's target gives a repetition rate, and a
document is emitted floor(rate) times, plus once more with a probability equal to
the fraction, drawn from a hash of the document, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .common import read_table, saved, small_or_shuffled

WORD = r"[^\x20\x09-\x0D]+"


def words(column: str = "text") -> Column:
    """Number of white-space-separated words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(weights: tuple[float, ...] = (5, 2, 1)) -> Column:
    """Weights dealt in turn to the sources in code-point order, the null source last."""
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank - 1, F.lit(len(weights))) + 1)


def source_targets(sizes: DataFrame, weight: Column, total_share: float = 1.0, max_repeat: float = 3.0) -> DataFrame:
    """Target and repetition rate of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. The sources share
    ``total_share`` of all sizes by ``weight``. No target exceeds ``max_repeat``
    times its source; what is cut off there goes to the other sources by weight.
    A source whose size is nought gets nought. The windows run over one row per
    source, never over documents.

    Capped sources are those with the smallest cap per unit of weight. Going up in
    that order, the level is what the capped ones leave, per unit of weight of
    the rest; the first level that the next cap can hold is the answer.
    """
    up = W.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    before = up.rowsBetween(W.unboundedPreceding, -1)
    rest = up.rowsBetween(W.currentRow, W.unboundedFollowing)
    every = W.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
            .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(total_share)))
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.min(F.when(F.col("cap_per_weight") >= F.col("level"), F.struct("cap_per_weight", "level")))
                        .over(every)["level"])
            .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def copies(key: Column, seed: Column) -> Column:
    """floor(rate) copies and a Bernoulli draw for the fraction, from the hash of seed and document key."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))
    return F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("bigint")


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, source, size in words and hash key of each document; rows that repeat id and text share a key."""
    return docs.select("doc_id", "source", words().alias("size"), F.xxhash64("doc_id", "text").alias("key"))


def repetition_rates(sized: DataFrame, weight: Column, max_repeat: float = 3.0, seeds: int = 32) -> DataFrame:
    """Target, repetition rate and hash seed of each source, from a saved table of sized documents.

    Few long documents can carry a source far from its target, so the draws of
    ``seeds`` seeds are added up in one pass and each source takes the seed that
    comes nearest.
    """
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weight,
                                   max_repeat=max_repeat), "source-targets")
    drawn = with_rates(sized, targets).groupBy("source").agg(
        F.first("target").alias("target"),
        F.array(*[F.sum(F.col("size") * copies(F.col("key"), F.lit(seed))) for seed in range(seeds)]).alias("taken"))
    miss = F.transform("taken", lambda t, i: F.struct(F.abs(t - F.col("target")).alias("miss"), i.alias("seed")))
    nearest = drawn.select(F.col("source").alias("drawn_source"), F.array_min(miss)["seed"].alias("seed"))
    return saved(targets.join(nearest, F.col("source").eqNullSafe(F.col("drawn_source"))).drop("drawn_source"),
                 "source-rates")


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with the saved values of their sources; the null source matches itself."""
    rates = small_or_shuffled(rates.withColumnRenamed("source", "rated_source"))
    return docs.join(rates, docs["source"].eqNullSafe(F.col("rated_source"))).drop("rated_source")


def mix(docs: DataFrame, weight: Column, max_repeat: float = 3.0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as many times as the mix takes it.

    Needs ``doc_id``, ``source`` and ``text``; other columns are carried along,
    whatever their names. Null and empty texts have size nought and are repeated
    like the rest of their source. An empty table gives an empty result.
    """
    rates = repetition_rates(saved(sized_documents(docs), "document-sizes"), weight, max_repeat)
    packed = docs.select("source", F.xxhash64("doc_id", "text").alias("key"),
                         F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    taken = with_rates(packed, rates).select("row", copies(F.col("key"), F.col("seed")).alias("copies"))
    return (taken.filter(F.col("copies") > 0)
            .select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy"))
            .select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, and its source's size and target."""
    sized = saved(sized_documents(read_table(spark, tables_dir, "documents")), "document-sizes")
    return with_rates(sized, repetition_rates(sized, cyclic_weights())).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies(F.col("key"), F.col("seed"))).alias("taken"))
