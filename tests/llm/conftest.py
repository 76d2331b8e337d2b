import pytest

from dealtally.llm.bpe import load_encoding


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def encoding():
    return load_encoding()
