import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, make_document_rows


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a document DataFrame from texts, with ids from 0 and three partitions."""
    return lambda texts: table(DOCUMENT_SCHEMA, make_document_rows(texts)).repartition(
        3, "doc_id"
    )


@pytest.fixture(scope="session")
def odd_docs(table):
    return table(DOCUMENT_SCHEMA, EDGE_CASE_ROWS).coalesce(2)
