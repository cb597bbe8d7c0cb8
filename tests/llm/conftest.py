"""Tokenizer and small corpus fixtures for the corpus operator tests."""

import pytest

from remitlake.llm import queries
from remitlake.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
