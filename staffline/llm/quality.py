"""Document quality from attention over passages.

Labels belong to documents, but a page can be bad in one place only. Every passage of
60 words is encoded by the shapes and hashes of its words and by how it repeats
itself. A gated attention network learns from document labels alone which passages
matter: the weighted mean of a document's passages decides its score. Several such
networks are trained side by side, each by one task on its own share of a bounded
sample, and their scores are averaged.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import free_worker, read_table, saved, slices, text_bytes
from .labelled import id_remainder, training_documents

HELD_OUT_REMAINDER = 0
PASSAGE_WORDS = 60
BUCKETS = 64
N_FEATURES = 2 * BUCKETS + 5
HIDDEN, GATE = 24, 12
NETWORKS = 4
REMEMBERED_WORDS = 250_000

_SHAPE = bytes(0x61 if 0x61 <= c <= 0x7A or c >= 0x80 else 0x41 if 0x41 <= c <= 0x5A else 0x30 if 0x30 <= c <= 0x39 else c
               for c in range(256))
_RUN = re.compile(rb"(.)\1+", re.S)


class WordCodes(dict):
    """A word as one number: hash (32 bits), bucket of its shape (6 bits), length up to 31 (5 bits).

    The shape replaces letters by a or A and digits by 0, and shortens runs: "Word!!" becomes "Aa!".
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        shape = crc32(_RUN.sub(rb"\1", word.translate(_SHAPE))) % BUCKETS
        code = self[word] = min(len(word), 31) << 38 | shape << 32 | crc32(word.lower())
        return code


def encode_passages(text: bytes, codes: WordCodes) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per passage of a text; a text without words is one empty passage."""
    words = text.split()
    if not words:
        return np.zeros((1, N_FEATURES), np.float32)
    code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    passage = np.arange(len(code)) // PASSAGE_WORDS
    n = int(passage[-1]) + 1
    size = np.bincount(passage, minlength=n).astype(np.float32)
    word, shape, length = code & 0xFFFFFFFF, code >> 32 & 63, code >> 38
    distinct = np.bincount(np.unique(passage << 32 | word) >> 32, minlength=n)
    again = np.bincount(passage[1:], weights=word[1:] == word[:-1], minlength=n)
    out = np.zeros((n, N_FEATURES), np.float32)
    out[:, :BUCKETS] = np.bincount(passage * BUCKETS + shape, minlength=n * BUCKETS).reshape(n, -1)
    out[:, BUCKETS:2 * BUCKETS] = np.bincount(passage * BUCKETS + word % BUCKETS, minlength=n * BUCKETS).reshape(n, -1)
    out[:, -5] = np.bincount(passage, weights=length, minlength=n) / 8
    out[:, -4], out[:, -3] = distinct, again
    out /= size[:, None]
    out[:, -2] = size / PASSAGE_WORDS
    out[:, :2 * BUCKETS] = np.sqrt(out[:, :2 * BUCKETS])
    out[:, -1] = np.log1p(len(words)) / 8
    return out


class AttentionNetwork:
    """Gated attention over the passages of each document, trained by Adam on the log loss."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def untrained(cls, seed: int) -> "AttentionNetwork":
        rng = np.random.default_rng(seed)
        shapes = {"H": (N_FEATURES, HIDDEN), "V": (HIDDEN, GATE), "U": (HIDDEN, GATE), "a": (GATE,), "c": (HIDDEN,)}
        weights = {k: rng.normal(0, (1 / s[0]) ** 0.5, s) for k, s in shapes.items()}
        return cls(weights | {"h": np.zeros(HIDDEN), "b": np.zeros(1)})

    def forward(self, x: np.ndarray, starts: np.ndarray):
        """Scores of documents whose passages begin at the rows ``starts`` of ``x``, with what the gradient needs."""
        w, sizes = self.w, np.diff(np.r_[starts, len(x)])
        h = np.tanh(x @ w["H"] + w["h"])
        t, g = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["U"])))
        e = (t * g) @ w["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["c"] + w["b"], -30, 30)))
        return p, (sizes, h, t, g, a, z)

    def gradient(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, decay: float) -> dict[str, np.ndarray]:
        w = self.w
        p, (sizes, h, t, g, a, z) = self.forward(x, starts)
        d = (p - labels) / len(labels)
        dz = np.repeat(d[:, None] * w["c"], sizes, axis=0)
        along = (dz * h).sum(1)
        de = a * (along - np.repeat(np.add.reduceat(a * along, starts), sizes))
        dt, dg = de[:, None] * w["a"] * g * (1 - t * t), de[:, None] * w["a"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["V"].T + dg @ w["U"].T) * (1 - h * h)
        grads = {"c": z.T @ d, "b": d.sum(keepdims=True), "a": (t * g).T @ de, "V": h.T @ dt, "U": h.T @ dg,
                 "H": x.T @ dh, "h": dh.sum(0)}
        return {k: v + (decay * w[k] if k not in "hb" else 0) for k, v in grads.items()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int, epochs: int = 25, batch: int = 32,
            rate: float = 0.005, decay: float = 1e-4) -> "AttentionNetwork":
        rng, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(x) for k, x in self.w.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                chosen = [bags[j] for j in order[i:i + batch]]
                starts = np.cumsum([0] + [len(b) for b in chosen[:-1]])
                step += 1
                for k, g in self.gradient(np.concatenate(chosen), starts, labels[order[i:i + batch]], decay).items():
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.001 * (g * g - v[k])
                    self.w[k] -= rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def train_member(group: pd.DataFrame) -> pd.DataFrame:
    """Weights of one network, trained on its share of the sample."""
    free_worker()
    group = group.sort_values(["text", "label"])
    codes, member = WordCodes(), int(group["member"].iloc[0])
    bags = [encode_passages(bytes(t), codes) for t in group["text"]]
    network = AttentionNetwork.untrained(member).fit(bags, group["label"].to_numpy(float), member)
    return pd.DataFrame([(k, list(w.shape), w.ravel()) for k, w in network.w.items()],
                        columns=["name", "shape", "weights"]).assign(member=member)


def train(training: DataFrame) -> list[dict[str, np.ndarray]]:
    """Weights of ``NETWORKS`` networks, each trained in one task on its share of the bounded ``training`` sample."""
    rows = (training.select(text_bytes().alias("text"), "label",
                            F.pmod(F.xxhash64(F.lit("network"), "text"), F.lit(NETWORKS)).cast("int").alias("member"))
            .groupBy("member").applyInPandas(train_member, "name string, shape array<int>, weights array<double>, member int")
            .collect())
    networks: dict[int, dict] = {}
    for r in rows:
        networks.setdefault(r["member"], {})[r["name"]] = np.array(r["weights"]).reshape(r["shape"])
    return [networks[k] for k in sorted(networks)]


def score_quality(docs: DataFrame, training: DataFrame, keep: list[str], threshold: float = 0.3) -> DataFrame:
    """Score whole texts: the columns in ``keep``, ``score`` (probability of good quality) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on. ``training`` holds ``text`` and ``label``;
    without any rows every document scores one half. Null texts are scored as empty
    ones; each row of ``docs`` gives one row.
    """
    networks = train(saved(training, "quality-training"))
    shared = docs.sparkSession.sparkContext.broadcast(networks)

    def run(batches):
        members, codes = [AttentionNetwork(w) for w in shared.value], WordCodes()
        for batch in slices(batches, 128):
            bags = [encode_passages(t, codes) for t in batch.column("__text").to_pylist()]
            scores = np.full(len(bags), 0.5)
            if members and bags:
                starts, x = np.cumsum([0] + [len(b) for b in bags[:-1]]), np.concatenate(bags)
                scores = np.mean([m.forward(x, starts)[0] for m in members], axis=0)
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "__text"]
            yield pa.RecordBatch.from_arrays([c for _, c in kept] + [pa.array(scores, pa.float64())],
                                             names=[n for n, _ in kept] + ["score"])

    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in keep] + [T.StructField("score", T.DoubleType())])
    return (docs.select(*[docs[f"`{c}`"] for c in keep], text_bytes().alias("__text")).mapInArrow(run, schema)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; four fifths of the labelled ones may be learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(5) == HELD_OUT_REMAINDER
    training = training_documents(docs, read_table(spark, tables_dir, "labels"), "quality", held_out)
    return score_quality(docs, training, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")
