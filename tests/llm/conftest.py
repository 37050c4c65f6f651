import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import get_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(get_vocabulary_path()))
