import pytest

from tests.llm.odd_texts import documents


@pytest.fixture(scope="session")
def docs(spark):
    """The odd documents with an id, and columns named like those the operators make themselves."""
    rows = [(i, t, "x", 1, None) for i, t in documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n_words int, ranges string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
