from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_rows, documents, with_clashing_columns


@pytest.fixture(scope="session")
def awkward(spark):
    """Return edge-case documents with extra columns that collide with operator column names."""
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
