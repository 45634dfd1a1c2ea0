"""Helpers shared by the corpus jobs: reading tables, saving intermediate results, joins that survive hot groups."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir

# Name under which a worker keeps objects between tasks.
KEPT = "kept_between_tasks"

# A group holding more than one row in this many counts as hot. At most this
# many groups can be hot, whatever the size of the table, so they may be broadcast.
HOT_SHARE = 256

# Dimension-like results are broadcast only up to this many rows.
SMALL_ROWS = 100_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in a folder of ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and nothing upstream is computed twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by_worker(name: str, make: Callable, argument):
    """``make(argument)``, kept under ``name`` by the Python worker for its next tasks of the same stage.

    Functions travel to workers by value, so what they cache themselves is gone after each task.
    """
    kept = sys.modules.setdefault(KEPT, ModuleType(KEPT)).__dict__
    stage = TaskContext.get().stageId()
    if kept.get(name, (None,))[0] != stage:
        kept[name] = stage, make(argument)
    return kept[name][1]


def free_worker() -> None:
    """Give back what the Python worker still holds from earlier stages, as it lives on while other stages need the memory."""
    context, kept = TaskContext.get(), sys.modules.get(KEPT)
    if context and kept:
        for name, value in list(vars(kept).items()):
            if isinstance(value, tuple) and value[0] != context.stageId():
                delattr(kept, name)
    pa.default_memory_pool().release_unused()


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches in short slices, so that few texts are Python objects at a time."""
    free_worker()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def groups(texts: list[bytes], size: int = 4_000_000) -> Iterator[list[bytes]]:
    """Texts in their order, about ``size`` bytes at a time; a longer text comes alone."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def small_or_shuffled(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a saved table for broadcast if its row count allows; otherwise leave it to a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def attach_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join every row to its group's values when single groups may hold a large share of the rows.

    ``groups`` has one row per ``key`` with the number of its rows in ``size``.
    Groups above 1/256 of all rows number at most 256: their rows are joined by
    broadcast, where they lie. All other rows meet their groups in a shuffled
    join, in which no key is large. Both inputs should be saved tables, as each
    is read twice. Null keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    limit = max(total // HOT_SHARE, 1)
    hot = groups.filter(F.col(size) > limit)
    cold = groups.filter(F.col(size) <= limit)
    hot_keys = F.broadcast(hot.select(key))
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(hot_keys, key, "left_anti").join(cold, key)))
