"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon of offensive words is learned from labelled documents: words, and
beginnings of words (which catch inflected forms in any language), that toxic
documents use far more often than others. A document is described by how densely
and how close to second-person words it uses them, and by its capitals, punctuation
and disguised spellings. Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table, saved, slices, text_bytes
from .decontamination import words
from .labelled import id_remainder, training_documents

HELD_OUT_REMAINDER = 1
PREFIXES = (3, 4, 5, 6, 8)
LEXICON_SIZE = 5000
REMEMBERED_WORDS = 1_000_000
NEAR = 3

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine euch ihr sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vos vosotros").split())

# Letters with digits or signs between them, and the letters that those stand for.
DISGUISED = re.compile(rb"[A-Za-z]+(?:[0-9@$*!#]+[A-Za-z]+)+")
UNDISGUISE = bytes.maketrans(b"013457@$!", b"oieastasi")

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def terms(word: bytes) -> list:
    """The word itself and its beginnings, in characters."""
    text = word.decode("utf-8", "replace")
    return [word, *(text[:n] for n in PREFIXES if len(text) >= n)]


def term_counts(training: DataFrame) -> DataFrame:
    """Toxic and other documents holding each term, per fold, for terms of toxic documents: ``term``, ``fold``, ``toxic``, ``other``."""
    def count(batches):
        seen: dict = {}
        for batch in slices(batches):
            for text, label, fold in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "fold"))):
                counter = seen.setdefault((fold, label), Counter())
                counter.update({t if isinstance(t, bytes) else b"^" + t.encode() for w in set(words(text)) for t in terms(w)})
        for (fold, label), counter in seen.items():
            items = list(counter.items())
            for i in range(0, len(items), 100_000):
                part = items[i:i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t for t, _ in part], pa.binary()), pa.array([fold] * len(part), pa.int32()),
                     pa.array([n * label for _, n in part], pa.int64()),
                     pa.array([n * (1 - label) for _, n in part], pa.int64())], names=["term", "fold", "toxic", "other"])

    counts = (training.select(text_bytes().alias("text"), "label", "fold")
              .mapInArrow(count, "term binary, fold int, toxic bigint, other bigint"))
    return counts.groupBy("term").agg(
        *[F.sum(F.when(F.col("fold") == f, F.col(c)).otherwise(0)).alias(f"{c}{f}") for f in range(5) for c in ("toxic", "other")])


def lexicon(counts: DataFrame, totals: dict, without: int | None = None) -> dict[bytes, float]:
    """The ``LEXICON_SIZE`` most telling terms, weighted by the lower bound of their log odds ratio.

    ``without`` leaves a fold out, so that its documents are described by words learned elsewhere.
    """
    folds = [f for f in range(5) if f != without]
    toxic, other = (sum((F.col(f"{c}{f}") for f in folds), F.lit(0)) for c in ("toxic", "other"))
    n_toxic, n_other = (sum(totals.get((f, label), 0) for f in folds) for label in (1, 0))
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((other + 0.5) / (n_other + 1))
    weight = odds - 1.96 * F.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))
    top = (counts.filter(toxic >= 2).select("term", weight.alias("weight")).filter("weight > 1")
           .orderBy(F.desc("weight"), "term").limit(LEXICON_SIZE))
    return {bytes(r["term"]): r["weight"] for r in top.collect()}


def add_features(docs: DataFrame, lexicons: list[dict[bytes, float]]) -> DataFrame:
    """Replace ``text`` by ``features``, using for each row the lexicon numbered in ``fold``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)
    schema = T.StructType([f for f in docs.schema.fields if f.name != "text"]
                          + [T.StructField("features", T.ArrayType(T.DoubleType()))])

    class Weights(dict):
        """Weight of a word: the greatest of its terms, nought if none is in the lexicon."""

        def __init__(self, listed):
            super().__init__()
            self.listed = listed

        def __missing__(self, word):
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            value = max(self.listed.get(t if isinstance(t, bytes) else b"^" + t.encode(), 0.0) for t in terms(word))
            self[word] = value
            return value

    def describe(text: bytes, weight: Weights) -> list[float]:
        w = words(text)
        n = max(len(w), 1)
        weights = np.fromiter(map(weight.__getitem__, w), np.float64, len(w))
        hits = np.flatnonzero(weights)
        near = sum(any(x in SECOND_PERSON for x in w[max(i - NEAR, 0):i + NEAR + 1]) for i in hits.tolist())
        disguised = DISGUISED.findall(text)
        hidden = [weight[d.lower().translate(UNDISGUISE, b"*#")] for d in disguised]
        size = max(len(text), 1)
        return [len(hits) / n, log(1 + len(hits)), float(weights.sum()) / n, float(weights.max(initial=0.0)),
                float(np.sqrt(len({w[i] for i in hits.tolist()}))), near / n,
                sum(map(SECOND_PERSON.__contains__, w)) / n,
                (len(text) - len(text.translate(None, CAPITALS))) / size,
                (len(text) - len(text.translate(None, PUNCTUATION))) / size, text.count(b"!") / size,
                len(disguised) / n, max(hidden, default=0.0)]

    def run(batches):
        weights = [Weights(listed) for listed in shared.value]
        for batch in slices(batches):
            rows = [describe(t, weights[f]) for t, f in zip(batch.column("text").to_pylist(), batch.column("fold").to_pylist())]
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "text"]
            yield pa.RecordBatch.from_arrays([c for _, c in kept] + [pa.array(rows, pa.list_(pa.float64()))],
                                             names=[n for n, _ in kept] + ["features"])

    return docs.mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, training: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (probability of being toxic) and ``predicted`` (1 from ``threshold`` on).

    ``training`` holds ``text``, ``label`` and ``fold``. Four folds train the trees and the
    fifth calibrates them. If either label is missing there, every document gets
    the share of toxic training documents (one half if there are none). Null texts
    are scored as empty ones; each row of ``docs`` gives one row.
    """
    training = saved(training, "toxicity-training")
    totals = {(r["fold"], r["label"]): r["count"] for r in training.groupBy("fold", "label").count().collect()}
    toxic, clean = (sum(totals.get((f, label), 0) for f in range(4)) for label in (1, 0))
    verdict = (F.col("score") >= threshold).cast("int").alias("predicted")
    if not toxic or not clean:
        share = F.lit((toxic + 0.5) / (toxic + clean + 1.0))
        return docs.select("doc_id", share.alias("score")).select("doc_id", "score", verdict)

    counts = saved(term_counts(training).filter(" + ".join(f"toxic{f}" for f in range(5)) + " > 1"), "toxicity-terms")
    lexicons = [lexicon(counts, totals, fold) for fold in range(5)]
    examples = saved(add_features(training.select("label", "fold", text_bytes().alias("text")), lexicons), "toxicity-examples")
    examples = examples.withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5,
                          seed=7).fit(examples.filter("fold < 4"))
    scored = add_features(docs.select("doc_id", text_bytes().alias("text"), F.lit(0).alias("fold")),
                          [lexicon(counts, totals)]).withColumn("features", array_to_vector("features"))
    raw = vector_to_array("probability")[1]
    scored = trees.transform(scored).select("doc_id", raw.alias("raw"))
    if totals.get((4, 0)) and totals.get((4, 1)):
        calibration = trees.transform(examples.filter("fold = 4")).select(raw.alias("raw"), F.col("label").cast("double"))
        curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(calibration)
        scored = curve.transform(scored)
    else:
        scored = scored.withColumn("score", F.col("raw"))
    return scored.select("doc_id", "score", verdict)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; two thirds of the labelled ones may be learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(3) == HELD_OUT_REMAINDER
    training = training_documents(docs, read_table(spark, tables_dir, "labels"), "toxic", held_out)
    return score_toxicity(docs, training).select("doc_id", held_out.alias("held_out"), "score", "predicted")
