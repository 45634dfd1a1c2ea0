"""Counting tokens with a shortcut for words and signs that are one token.

Once, before any text is read, every vocabulary string is encoded on its own;
those that come back as a single token are proven to count one wherever the tokenizer's
own splitting sets them apart. In the texts these are looked up, also where a sign follows
a word directly, and only the others go through the tokenizer's merges.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import groups, read_table, slices, text_bytes
from .pieces import WordLengths, distinct_pieces, load_tokenizer, read_definition

WORD_END = "</w>"


def whole_tokens(tokenizer) -> dict[bytes, int]:
    """Words and runs of signs from the vocabulary that the tokenizer encodes as one token when they stand alone."""
    words = [w[:-len(WORD_END)] for w in tokenizer.get_vocab(with_added_tokens=False) if w.endswith(WORD_END) and w.isascii()]
    words = [w for w in words if w and w == w.lower() and not w.isspace()]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return {w.encode(): 1 for w, e in zip(words, encoded) if len(e) == 1}


def add_token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """Size of each text in bytes and tokens: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    For tokenizers that fold case and drop white space, so that a text's tokens are
    those of its words. Begin and end tokens are not added; the strings of special
    tokens inside a text count as the library reads them. A null or empty text
    has no tokens; texts may be of any length. One row per input row, repeated rows and null ids included;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    definition = read_definition(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(load_tokenizer(definition))))

    def count(batches):
        definition, whole = shared.value
        tokens = WordLengths(load_tokenizer(definition), whole)

        def lengths(texts):
            for group in groups(texts):
                # Case is folded first so that "The" finds "the"; a text that could spell
                # a special token in capitals is left to the tokenizer.
                folded = pa.array([t if b"<|" in t else t.lower() for t in group], pa.large_binary()).cast(pa.large_string())
                distinct, number, edges = distinct_pieces(pc.ascii_split_whitespace(folded))
                n = np.fromiter((tokens[w.encode()] if w else 0 for w in distinct), np.int64, len(distinct))
                yield np.diff(np.r_[0, np.cumsum(n[number])][edges])

        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(np.concatenate([*lengths(texts)]))],
                names=["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return (docs.select("doc_id", text_bytes().alias("text")).mapInArrow(count, schema)
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the lower-case word vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return add_token_counts(read_table(spark, tables_dir, "documents"), path)
