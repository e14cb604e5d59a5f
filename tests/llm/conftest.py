import pytest
from tokenizers import Tokenizer

from colink.llm.queries import TOKENIZER_FILE
from colink.llm.token_ids import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE, end_id=1)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
