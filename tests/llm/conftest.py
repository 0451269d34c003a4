import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
