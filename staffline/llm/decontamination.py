"""Finding benchmark passages in documents by multi-pattern search over words.

The patterns are all runs of 13 consecutive benchmark words. As in Wu and Manber's
algorithm, a shift table says for the last words before the reading position how
far ahead the next occurrence could end, so most of a text is never looked at. Where
a run could end, the bucket of its last words names the candidates, which are
compared word by word. Symbols are words instead of letters, which makes blocks
selective and shifts long.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table, saved, slices, text_bytes

WINDOW_WORDS = 13

# Windows searched for at a time. A larger benchmark is searched for in several passes.
WINDOWS_PER_PASS = 200_000

# A-Z becomes a-z; every other ASCII character but digits and a-z separates words.
# Bytes above 0x7F are parts of letters beyond ASCII and stay.
_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
FOLD = bytes(c if c in _KEPT else 0x20 for c in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class WordSearch:
    """Shift tables and buckets for patterns of one length."""

    def __init__(self, length: int, patterns: list[tuple[bytes, ...]]):
        self.length = length
        self.block = block = min(2, length)
        self.furthest = length - block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, set[tuple]] = {}
        for pattern in patterns:
            for end in range(block, length + 1):
                key = pattern[end - block:end]
                self.shifts[key] = min(self.shifts.get(key, self.furthest), length - end)
            self.buckets.setdefault(pattern[-block:], set()).add(pattern)

    def occurrences(self, text: list[bytes]):
        """(start, pattern) of every occurrence, in order."""
        end, size, block, length, furthest = self.length, len(text), self.block, self.length, self.furthest
        shift_of = self.shifts.get
        while end <= size:
            key = tuple(text[end - block:end])
            shift = shift_of(key, furthest)
            if shift:
                end += shift
                continue
            candidate = tuple(text[end - length:end])
            if candidate in self.buckets[key]:
                yield end - length, candidate
            end += 1


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the benchmark texts with the ids of the items that hold them: ``words``, ``items``.

    An item with fewer words is one window; an item without words has none.
    """
    def cut(batches):
        for batch in slices(batches, 64):
            runs, ids = [], []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                w = words(text)
                found = {b" ".join(w[i:i + window]) for i in range(max(len(w) - window, 0) + 1)} if w else ()
                runs.extend(found)
                ids.extend([item] * len(found))
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary()), pa.array(ids, pa.string())],
                                             names=["words", "item"])

    cut_up = items.select(F.col("item_id").cast("string").alias("item"), text_bytes().alias("text"))
    return cut_up.mapInArrow(cut, "words binary, item string").groupBy("words").agg(F.collect_set("item").alias("items"))


def _search(docs: DataFrame, rows: list) -> DataFrame:
    """Add the hits of one pass to ``hits`` (covered word ranges) and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast([(bytes(r["words"]), r["items"]) for r in rows])

    def scan(batches):
        by_length: dict[int, list] = {}
        holders = {}
        for run, items in shared.value:
            pattern = tuple(run.split())
            holders[pattern] = items
            by_length.setdefault(len(pattern), []).append(pattern)
        searches = [WordSearch(n, patterns) for n, patterns in by_length.items()]
        for batch in slices(batches):
            counts, hits, items = [], [], []
            for text, old_hits, old_items in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items"))):
                w = words(text)
                covered, found = [(h["first"], h["last"]) for h in old_hits], set(old_items)
                for search in searches:
                    for start, pattern in search.occurrences(w):
                        covered.append((start, start + search.length))
                        found.update(holders[pattern])
                counts.append(len(w))
                hits.append([{"first": a, "last": b} for a, b in merged(covered)])
                items.append(sorted(found))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["n_words"] = pa.array(counts, pa.int64())
            columns["hits"] = pa.array(hits, HIT_TYPE)
            columns["items"] = pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(scan, docs.schema)


HIT_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching half-open ranges joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_benchmark_words(docs: DataFrame, items: DataFrame, keep: dict[str, Column] | None = None,
                         windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Words of each text that lie inside a benchmark window.

    Returns, per row of ``docs``: the columns in ``keep`` (name to expression, by
    default ``doc_id``), ``n_words``, ``hits`` (word ranges, first included and last not) and
    ``items`` (ids of the items found, as sorted strings). Null texts have no words.
    Benchmark rows that share an id are one item; windows of rows without an id
    count as hits but name no item. Either table may be empty.

    The windows reach the tasks in passes of bounded size, so the benchmark may be of any size.
    """
    keep = keep or {"doc_id": F.col("doc_id")}
    spark = docs.sparkSession
    windows = saved(benchmark_windows(items), "benchmark-windows")
    passes = max(-(-windows.count() // windows_per_pass), 1)
    share = F.pmod(F.xxhash64("words"), F.lit(passes))
    found = docs.select(*[c.alias(name) for name, c in keep.items()], text_bytes().alias("text"),
                        F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<struct<first:bigint,last:bigint>>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    found = spark.createDataFrame([], T.StructType(found.schema.fields)).unionByName(found)  # all columns nullable
    for number in range(passes):
        found = _search(found, windows.filter(share == number).collect())
        if number + 1 < passes:
            found = saved(found, "search-pass")
    return found.drop("text")


def with_verdict(found: DataFrame, share: int = 20) -> DataFrame:
    """Add ``n_hit``, ``n_items`` and ``contaminated``: at least one word in ``share`` lies inside a benchmark window."""
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"])
    return (found.withColumn("n_hit", n_hit).withColumn("n_items", F.size("items").cast("bigint"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it quotes and whether that contaminates it."""
    found = find_benchmark_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return with_verdict(found).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are not contaminated, with all their columns."""
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    return with_verdict(find_benchmark_words(docs, items, {"row": row})).filter(~F.col("contaminated")).select("row.*")
