"""Corpus jobs where only the driver has the package."""

import os
import subprocess
import sys

import staffline

JOBS = """
import os, sys
sys.path.insert(0, sys.argv[1])
from staffline.llm import (conversation_trie, decontamination, near_duplicates, nearest, quality, repeated_passages,
                           token_counts, token_files, toxicity, whitening)
from staffline.llm.common import read_table
from staffline.session import build_session

spark, tables = build_session("local[4]", 4), sys.argv[2]

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("staffline") is not None))

assert spark.range(4).mapInPandas(importable, "id bigint").agg({"id": "sum"}).first()[0] == 0
for job in (decontamination.contaminated_documents, near_duplicates.near_duplicates, nearest.nearest_embeddings, quality.quality_scores,
            repeated_passages.without_repeated_passages, token_counts.token_counts, token_files.packed_token_output, toxicity.toxicity_scores):
    assert job(spark, tables).count(), job
assert whitening.whitened_embeddings(read_table(spark, tables, "embeddings")).count()
assert conversation_trie.conversation_trie(read_table(spark, tables, "conversations"))[0].count()
print("all ran")
"""


def test_workers_need_not_have_the_package(tiny_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(staffline.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", JOBS, root, tiny_dir], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900)
    assert "all ran" in run.stdout, run.stderr[-3000:]
