import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_clashing_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def sample(data_dir):
    return f"{data_dir}/sf0.01"
