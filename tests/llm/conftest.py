import pytest

from faretap.sources.tables import read_table


@pytest.fixture(scope="session")
def documents(spark, odd):
    """A small document table with null texts and languages, copies and benchmark passages."""
    return read_table(spark, odd, "documents")


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}
