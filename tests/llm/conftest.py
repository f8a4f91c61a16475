import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text, source) rows."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (k, r, "web") for k, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null, empty, blank and very long texts, repeated rows and ids, and nulls in every column."""
    return documents(
        [(1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, "word", "b"), (4, "word", "b"), (4, "other words", "b"),
         (None, "no id", "a"), (None, None, None), (5, "long text " * 50_000, "a"), (6, "é😀" * 40, "b"), (7, "\x00 \x7f", "a")]
    )
