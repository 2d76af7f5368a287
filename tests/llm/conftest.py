import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shoptrail.llm.tokens import default_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, with_clashing_columns


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """The sample tables, at a scale factor large enough to measure classifier accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """`EDGE_CASE_ROWS`, with extra columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(make_corpus_df(spark, EDGE_CASE_ROWS).coalesce(2))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def plain_ids():
    """A reference encoder that gets a text's token IDs directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
