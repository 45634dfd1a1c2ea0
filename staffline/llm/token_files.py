"""Token ids in bit-packed files.

Each id takes as many bits as the largest id of the vocabulary needs. Documents
follow one another in ascending id order in blocks of about 64k ids. A block is
one row of a Parquet table, written and committed by Spark on any file system; the
row names its part, its place among the part's ids and the documents in it, so a
reader can find an id range by its offsets and unpack just those blocks with numpy.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from ..session import new_work_dir
from .common import kept_by_worker, read_table, saved, slices, small_or_shuffled, text_bytes
from .pieces import SpacedIds, load_tokenizer, read_definition

BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide little-endian numbers, the last byte filled with noughts."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids of a packed block, from its ``start``-th on."""
    first, last = start * bits // 8, -(-(start + count) * bits // 8)
    octets = np.frombuffer(data, np.uint8)[first:last]
    if bits % 8 == 0:
        wide = np.zeros((count, 4), np.uint8)
        wide[:, :bits // 8] = octets.reshape(count, -1)
        return wide.view("<u4").ravel()
    flags = np.unpackbits(octets, bitorder="little")[start * bits - first * 8:][:count * bits]
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flags.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def text_encoder(definition: str) -> SpacedIds:
    """Ids of texts, in pieces, by the tokenizer of a JSON definition."""
    settings = json.loads(definition)
    splits = settings["pre_tokenizer"] or {}
    byte_level = (splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"]
                  and settings["normalizer"] is None)
    return SpacedIds(load_tokenizer(definition), spaced=byte_level)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = 2) -> DataFrame:
    """Encode every text, append ``end_id``, and write the packed blocks to ``path``; returns the written table.

    Columns: ``part``, ``start`` (ids before the block within its part), ``n_ids``,
    ``bits``, ``doc_ids``, ``lengths`` (ids per document) and ``packed``. Documents
    ascend by ``doc_id`` over parts and blocks, nulls first; rows that share an id
    stay side by side. A null or empty text is its end id alone. A block ends with the
    document that fills it, so a very long document makes one long block. An empty table gives
    no blocks. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    definition = read_definition(tokenizer_path)
    largest = max(load_tokenizer(definition).get_vocab_size(with_added_tokens=True) - 1, end_id or 0)
    bits = max(largest.bit_length(), 1)
    end = np.array([] if end_id is None else [end_id], "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        encoder = kept_by_worker("text-encoder", text_encoder, shared.value)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size = [], [], [], 0

        def block():
            data = np.concatenate(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(data)], pa.int64()),
                 pa.array([bits], pa.int32()), pa.array([doc_ids], pa.list_(id_type)),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([pack(data, bits)], pa.binary())],
                names=["part", "start", "n_ids", "bits", "doc_ids", "lengths", "packed"])

        for batch in slices(batches):
            id_type = batch.schema.field("doc_id").type
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                lengths.append(len(found) + len(end))
                ids += [found, end]
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    doc_ids, lengths, ids, size = [], [], [], 0
        if doc_ids:
            yield block()

    doc_id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("bits", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(doc_id_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("packed", T.BinaryType())])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", text_bytes().alias("text")).repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(encode, schema).write.parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def read_token_ids(blocks: DataFrame) -> DataFrame:
    """Unpack a written table into one row per document: ``part``, ``start`` in its part, ``doc_id``, ``ids_le32``."""
    def decode(batches):
        for batch in slices(batches, 8):
            rows = [], [], [], []
            for row in batch.to_pylist():
                data = unpack(row["packed"], row["bits"], row["n_ids"]).tobytes()
                at = 0
                for doc_id, length in zip(row["doc_ids"], row["lengths"]):
                    for column, value in zip(rows, (row["part"], row["start"] + at, doc_id,
                                                    data[4 * at:4 * (at + length)])):
                        column.append(value)
                    at += length
            types = (pa.int32(), pa.int64(), batch.schema.field("doc_ids").type.value_type, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)],
                                             names=["part", "start", "doc_id", "ids_le32"])

    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType),
                           T.StructField("ids_le32", T.BinaryType())])
    return blocks.mapInArrow(decode, schema)


def part_starts(blocks: DataFrame) -> DataFrame:
    """Ids written before each part, from one total per part."""
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))


def token_digests(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as packed token files, read them back, and describe each document's ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` over the ids as little-endian 32-bit integers.
    """
    blocks = write_token_files(docs, new_work_dir(docs.sparkSession, "token-files"), tokenizer_path, end_id)
    starts = small_or_shuffled(saved(part_starts(blocks), "part-starts"))
    return read_token_ids(blocks).join(starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("start")).alias("start"),
        (F.length("ids_le32") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids_le32").alias("ids_crc32"))


def packed_token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as byte-level BPE ids in packed files, described from the files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, tables_dir, "documents"), path)
