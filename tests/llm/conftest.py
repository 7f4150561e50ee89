"""Corpus fixtures for the report tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel.llm import parcels
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(autouse=True)
def several_shards(monkeypatch):
    """Lower the minimum shard size so that even the smallest corpus spans several shards."""
    monkeypatch.setattr(parcels, "MIN_SHARD_RECORDS", 10)


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest corpus with edge-case rows added to its documents table."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extra_rows = [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in EDGE_CASE_ROWS
            if name == "documents"
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
