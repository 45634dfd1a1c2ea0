import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """A small documents table from (doc_id, text, source) rows, with columns whose names the jobs use themselves."""
    def make(rows):
        rows = [(i, t, s, "x", 1) for i, t, s in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, key string, score int")
    return make
