"""Shared document fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample documents as dictionaries, keyed by ``doc_id``."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture
def frame(spark):
    """Return a document DataFrame factory with optional extra columns and default ids from 0."""

    def create_docs_df(texts, *extra_columns, ids=None):
        rows = [
            (i, text, *["extra"] * len(extra_columns))
            for i, text in zip(ids or range(len(texts)), texts)
        ]
        schema = ", ".join(
            [
                "doc_id long, text string",
                *(f"`{name}` string" for name in extra_columns),
            ]
        )
        return spark.createDataFrame(rows, schema)

    return create_docs_df
