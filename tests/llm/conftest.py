import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a documents table of (doc_id, text) pairs, with extra columns of awkward names."""
    def make(rows):
        full = [(i, text, 1, 1, "src0", None) for i, text in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, n bigint, copy int, source string, lang string")
    return make
