import pytest

from tests.llm.corpora import generate_mixed_texts, write_corpus


@pytest.fixture(scope="session")
def texts():
    """Return the texts in ``corpus_dir`` ordered by ID, with nulls replaced by empty strings."""
    return [text or "" for text in generate_mixed_texts()]


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), enumerate(generate_mixed_texts())
    )
