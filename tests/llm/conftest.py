import pytest

from tillbook.llm.tables import read_table


@pytest.fixture(scope="session")
def documents(spark, typical_dir):
    return read_table(spark, typical_dir, "documents")
