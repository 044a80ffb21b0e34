"""Shared corpus fixtures."""

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def corpora(data_root, tmp_path_factory):
    """Return the directories of the standard, edge-case (with conflicting column names) and empty corpora."""
    return {
        "ordinary": str(data_root / "sf0.01"),
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward-corpus"),
            CONFLICTING_COLUMNS,
            **make_edge_case_tables()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }
