"""Input table fixtures for the bank job tests."""

import pytest

from tests.bank.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def usual_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(data_root, tmp_path_factory) -> str:
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )
