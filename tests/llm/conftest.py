import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept int, row string"


@pytest.fixture(scope="session")
def table(spark):
    """Make a documents table from (doc_id, text, lang, source) rows, with columns named like results."""
    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), len(r[1] or ""), "mine", 7, "own") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
