"""Small corpora and tokenizer files for the tests of corpus operators."""

import os

import pytest

from odd_texts import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with extra columns whose names clash with working names."""
    rows = [(i, t, "x", i % 3, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, count int, hash string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
