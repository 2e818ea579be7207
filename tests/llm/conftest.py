import os

import pytest


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def documents(spark):
    """Rows as a documents table, from (doc_id, text) pairs, with a column that clashes with operators' own."""
    def make(*rows, extra="removed"):
        return spark.createDataFrame([(*r, "x") for r in rows], f"doc_id long, text string, {extra} string")
    return make
