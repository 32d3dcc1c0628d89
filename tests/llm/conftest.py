import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def small_table(spark):
    """Makes a DataFrame from rows and a schema, with an extra column whose name clashes with working names."""
    def make(rows, schema):
        return spark.createDataFrame([(*r, 0) for r in rows], f"{schema}, n long").repartition(3)
    return make
