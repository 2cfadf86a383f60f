import pytest

DOCUMENTS = "doc_id long, text string, lang string, score string, id string, _lines_of string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts to a documents table whose extra columns have awkward names."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, None, "s", "x", "y") for i, t in zip(ids, texts)], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, non-ASCII and very long texts."""
    return [None, "", " \n\t ", "one", "one", "Été à l'ÎLE\nßß ñ 日本語 😀", "word " * 30_000, "x" * 50_000, "a\n\na\nA \n"]
