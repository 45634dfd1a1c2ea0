"""Removing passages that repeat across documents: sliding spans of sentences.

From every sentence on, a run of at least two consecutive sentences is hashed, and the hashes of the whole corpus are
joined: sentences in a span that stands earlier, in another document or further up in the same
one, are removed. Copied passages rarely begin and end with a sentence, so each match is
extended word by word into the sentences before and behind it. Words are what stands between
white space, and equal whatever the case of ASCII letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import attach_group, read_table, saved, slices, text_bytes
from .words import WordHashes

# A span is the shortest run of at least so many sentences that has so many words.
SPAN_SENTENCES = 2
SPAN_WORDS = 10
SPANS_AT_ONCE = 1_000_000

# The filter of repeated spans: bits for each, at most 128 MB in all, built in pieces of 32 KB.
FILTER_BITS_EACH = 16
MAX_FILTER_BITS = 1 << 30
PIECE_BITS = 1 << 18

_IS_STOP = np.isin(np.arange(256), list(b".!?"))


@dataclass
class Sentences:
    """A text's words (hashes, first bytes) and the word behind each sentence's last."""

    words: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def spans(self, hashes: WordHashes, sentences: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The span from each sentence on, if the text has enough behind it: hash, first sentence, sentence behind the last."""
        edges = np.r_[0, self.ends]
        start = np.arange(len(self.ends))
        end = np.maximum(start + sentences, np.searchsorted(edges, edges[:-1] + least))
        start, end = start[end <= len(self.ends)], end[end <= len(self.ends)]
        return hashes.stretches(self.words, edges[start], edges[end]), start, end


def sentences_of(text: bytes, hashes: WordHashes) -> Sentences:
    """A sentence ends with a word that ends in ``.``, ``!`` or ``?``, with its line, or with the text."""
    words, begins, ends = hashes.words(text)
    if not len(words):
        return Sentences(words, begins, ends)
    codes = np.frombuffer(text, np.uint8)
    line_feeds = np.flatnonzero(codes == 10)
    last = _IS_STOP[codes[ends - 1]]
    last[:-1] |= np.searchsorted(line_feeds, begins[1:]) > np.searchsorted(line_feeds, ends[:-1])
    last[-1] = True
    return Sentences(words, begins, np.flatnonzero(last) + 1)


def repeated_spans(docs: DataFrame, sentences: int, least: int) -> np.ndarray:
    """A bitmap of the span hashes that occur more than once; others may pass it, too."""
    def count(held):
        spans, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(spans.view(np.int64)), pa.array(n, pa.int64())], names=["span", "n"])

    def find(batches):
        hashes, held, size = WordHashes(), [], 0
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                held.append(sentences_of(text, hashes).spans(hashes, sentences, least)[0])
                size += len(held[-1])
            if size > SPANS_AT_ONCE:
                yield count(held)
                held, size = [], 0
        if size:
            yield count(held)

    def piece(table: pa.Table) -> pa.Table:
        bits = np.zeros(PIECE_BITS, np.uint8)
        bits[table.column("slot").to_numpy() % PIECE_BITS] = 1
        return pa.table({"piece": table.column("piece")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    repeated = saved(docs.select(text_bytes().alias("text")).mapInArrow(find, "span bigint, n bigint")
                     .groupBy("span").agg(F.sum("n").alias("n")).filter("n > 1").select("span"), "repeated-spans")
    size = min(max(1 << (repeated.count() * FILTER_BITS_EACH).bit_length(), PIECE_BITS), MAX_FILTER_BITS)
    slots = repeated.select(F.col("span").bitwiseAND(F.lit(size - 1).cast("bigint")).alias("slot")).distinct()
    pieces = slots.withColumn("piece", F.floor(F.col("slot") / PIECE_BITS)).groupBy("piece").applyInArrow(
        piece, "piece bigint, bits binary")
    bitmap = np.zeros((size // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for row in pieces.toLocalIterator():
        bitmap[row.piece] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries two arrays share from their beginning on."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def repeated_stretches(docs: DataFrame, sentences: int, least: int) -> DataFrame:
    """Stretches of words that stand earlier: ``key``, ``first``, ``last`` (exclusive).

    Documents are ordered by id and key. A span does not repeat one that it overlaps.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_spans(docs, sentences, least))

    def find(batches):
        hashes, bitmap = WordHashes(), repeated.value
        for batch in slices(batches):
            rows = [], [], [], [], [], [], [], [], []
            for doc, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "key", "text"))):
                found = sentences_of(text, hashes)
                spans, starts, ends = found.spans(hashes, sentences, least)
                slot = (spans & np.uint64(len(bitmap) * 8 - 1)).astype(np.int64)
                edges = [0, *found.ends.tolist()]
                words = found.words.view(np.int64)
                for at in np.flatnonzero(bitmap[slot >> 3] & (128 >> (slot & 7))).tolist():
                    i, end = int(starts[at]), int(ends[at])
                    first, last = edges[i], edges[end]
                    before, behind = words[edges[max(i - 1, 0)]:first], words[last:edges[min(end + 1, len(edges) - 1)]]
                    for column, value in zip(rows, (spans[at].view(np.int64), doc, key, i, end, first, last, before[::-1], behind)):
                        column.append(value)
            types = [pa.int64()] * 7 + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)],
                                             names=["span", "doc", "key", "start", "end", "first", "last", "before", "behind"])

    def extend(batches):
        for batch in slices(batches, 4096):
            before, behind, first_before, first_behind = (
                batch.column(c) for c in ("before", "behind", "first_before", "first_behind"))
            values = [(c.values.to_numpy(), c.offsets.to_numpy()) for c in (before, first_before, behind, first_behind)]
            shared = np.array([[common_start(a[i[n]:i[n + 1]], b[j[n]:j[n + 1]]) for n in range(batch.num_rows)]
                               for (a, i), (b, j) in (values[:2], values[2:])], np.int64).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(batch.column("first").to_numpy() - shared[0]),
                                              pa.array(batch.column("last").to_numpy() + shared[1])], names=["key", "first", "last"])

    found = saved(docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc"), "key",
                              text_bytes().alias("text"))
                  .mapInArrow(find, "span bigint, doc bigint, key bigint, start bigint, end bigint, first bigint, last bigint, "
                                    "before array<bigint>, behind array<bigint>"), "document-spans")
    earliest = saved(found.groupBy("span").agg(F.min(F.struct("doc", "key", "start", "end", "before", "behind")).alias("e"), F.count("*").alias("n"))
                     .filter("n > 1"), "earliest-spans")
    later = attach_group(found, earliest, "span", "n").filter(
        (F.col("doc") != F.col("e.doc")) | (F.col("key") != F.col("e.key")) | (F.col("start") >= F.col("e.end")))
    return later.select("key", "first", "last", "before", "behind", F.col("e.before").alias("first_before"),
                        F.col("e.behind").alias("first_behind")).mapInArrow(extend, "key bigint, first bigint, last bigint")


def remove_repeated_passages(docs: DataFrame, sentences: int = SPAN_SENTENCES, least: int = SPAN_WORDS) -> DataFrame:
    """Each document without the passages that repeat earlier ones: ``doc_id``, ``text``, ``n_sentences``, ``n_removed``, ``removed``.

    A passage is a run of at least ``sentences`` whole sentences with ``least`` words or more, and the equal words around it.
    ``removed`` lists the byte ranges (first included, last not) cut from the UTF-8 text;
    ``n_removed`` counts the sentences that lost words, in whole or in part.
    The document with the smallest id keeps a passage; a text made up of repeated
    passages becomes empty, and one of fewer sentences never changes. Null texts come out empty, null ids rank last,
    rows that repeat id and text come out alike, and an empty table gives no rows. A very long text takes about
    50 bytes of memory a word. Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    marked = repeated_stretches(keyed, sentences, least).groupBy("key").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def cut(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            texts, counts, gone, ranges = [], [], [], []
            for text, firsts, lasts in zip(*(batch.column(c) for c in ("text", "firsts", "lasts"))):
                text = text.as_py()
                found = sentences_of(text, hashes)
                removed, touched = [], 0
                if firsts.is_valid:
                    depth = np.zeros(len(found.words) + 1, np.int64)
                    np.add.at(depth, firsts.values.to_numpy(), 1)
                    np.add.at(depth, lasts.values.to_numpy(), -1)
                    covered = np.cumsum(depth) > 0
                    edges = np.flatnonzero(np.diff(np.r_[False, covered])).reshape(-1, 2)
                    begins = np.r_[found.begins, len(text)]
                    begins[0] = 0
                    removed = [(int(begins[a]), int(begins[b])) for a, b in edges]
                    touched = int(np.count_nonzero(np.add.reduceat(covered[:-1], np.r_[0, found.ends[:-1]])))
                kept, at = [], 0
                for a, b in removed:
                    kept.append(text[at:a])
                    at = b
                texts.append(b"".join([*kept, text[at:]]))
                counts.append(len(found.ends))
                gone.append(touched)
                ranges.append([{"first": a, "last": b} for a, b in removed])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(gone, pa.int64()), pa.array(ranges, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                names=["doc_id", "text", "n_sentences", "n_removed", "removed"])

    return (keyed.join(marked, "key", "left").select("doc_id", text_bytes().alias("text"), "firsts", "lasts")
            .mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_sentences bigint, "
                             "n_removed bigint, removed array<struct<first:bigint,last:bigint>>"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with repeated passages removed from all but the first document."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
