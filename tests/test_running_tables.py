"""What streams carry between micro-batches stays small and right over many batches. All rows are made up."""

import random

from pyspark.sql import functions as F

from staffline.session import new_work_dir
from staffline.streaming.running import RunningTable, SeenNumbers, covering_blocks


def test_few_blocks_cover_many_batches():
    for batches in [*range(250), 999, 1000, 1001, 98_765]:
        blocks = covering_blocks(batches)
        held = 0
        for first, size in blocks:
            assert first == held and first % size == 0
            held += size
        assert held == batches and len(blocks) <= 9 * len(str(batches))


def _sums(spark, path):
    return RunningTable(spark, path, "k string, n bigint",
                        lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))


def test_counts_of_many_batches_and_of_replays(spark):
    table = _sums(spark, new_work_dir(spark, "sums"))
    assert table.read().collect() == []
    for batch in range(21):
        for _ in range(2 if batch in (3, 9, 20) else 1):  # replayed after a failure
            table.add(spark.createDataFrame([("all", 1), (f"k{batch % 3}", batch), (f"k{batch % 3}", 1)], "k string, n long").coalesce(1), batch)
    want = {"all": 21} | {f"k{r}": sum(b + 1 for b in range(21) if b % 3 == r) for r in range(3)}
    assert {r.k: r.n for r in table.read().collect()} == want
    assert {r.k: r.n for r in table.read(before=10).collect()}["all"] == 10
    assert len(table.read().inputFiles()) <= 3 * 8  # three blocks


def test_seen_numbers_match_a_set(spark):
    seen = SeenNumbers(spark, new_work_dir(spark, "seen"))
    rng = random.Random(4)
    edges = [-40_000, -32_768, -1, 0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 65_536, 65_537, 10**12]
    known = set()
    for batch in range(12):
        numbers = [rng.choice(edges) + rng.randrange(12) for _ in range(40)]
        rows = spark.createDataFrame([(n, "x") for n in numbers] + [(None, "no number")], "seq long, note string").coalesce(1)
        fresh = [r.seq for r in seen.unseen(rows, batch).collect()]
        assert sorted(n for n in fresh if n is not None) == sorted(n for n in numbers if n not in known)
        assert fresh.count(None) == 1
        seen.add(rows, batch)
        known.update(numbers)
