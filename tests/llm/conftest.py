from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_corpus(sample_table) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_table("documents")}
