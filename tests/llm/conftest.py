"""Fixtures for the sample corpus and the tokenizer files."""

import duckdb
import pytest

from stowline.llm import inputs
from stowline.sources.tables import get_table_path


@pytest.fixture(scope="session")
def corpus_sql(data_dir):
    """Provide a function that runs DuckDB SQL on the sample corpus and returns an Arrow table."""
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{get_table_path(data_dir, 'documents')}'"
    )
    return lambda sql: connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="session")
def texts(sample):
    """Return the sample document texts keyed by ``doc_id``."""
    return {row["doc_id"]: row["text"] for row in sample("documents")}


@pytest.fixture(scope="session")
def piece_model():
    return inputs.get_tokenizer_path(inputs.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="session")
def byte_pair_model():
    return inputs.get_tokenizer_path(inputs.BYTE_PAIR_MODEL)
