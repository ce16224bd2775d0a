import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table; the texts in these tests are made up."""

    def build(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string" + extra)

    return build
