import pytest

from tillhouse.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
