"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: frame(rows, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="session", params=["sf0.001", "odd", "empty"])
def corpus_dir(request, tables_at, tmp_path_factory):
    """Return the directory of a sample, edge-case or empty corpus."""
    if request.param.startswith("sf"):
        return tables_at(request.param)
    folder = tmp_path_factory.mktemp(f"{request.param}-corpus")
    write_corpus(folder, empty=request.param == "empty")
    return str(folder)
