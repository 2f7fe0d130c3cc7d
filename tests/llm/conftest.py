"""Corpus fixtures shared by the text operator tests."""

import pytest

from tests.llm.corpora import write_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_rows"))


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_rows"))


@pytest.fixture(params=["sample_corpus", "odd_rows", "no_rows"])
def corpus(request):
    return request.getfixturevalue(request.param)
