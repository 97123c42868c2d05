import pytest


@pytest.fixture
def texts(spark):
    """Builds a table of texts with a column that no operator knows."""

    def build(rows, id_column="doc_id"):
        return spark.createDataFrame([(*row, "x") for row in rows], f"{id_column} long, text string, n_words string")

    return build
