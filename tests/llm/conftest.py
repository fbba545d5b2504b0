"""Shared fixtures for the corpus tests."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultline.workspace import session_settings
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture
def at_scale(spark, no_broadcast):
    """Simulate large tables: no broadcast joins, many tasks and many Arrow batches per task."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def near_copies_dir(sample_dir, tmp_path_factory):
    """Write the sample corpus plus a near-duplicate (one extra word) of every tenth document."""
    folder = tmp_path_factory.mktemp("near_copies")
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = docs.to_pylist()
    rows += [
        row | {"doc_id": ~row["doc_id"], "text": f"{row['text']} more"}
        for row in rows[::10]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, docs.schema), folder / "documents.parquet"
    )
    shutil.copy(f"{sample_dir}/labels.parquet", folder)
    return str(folder)
