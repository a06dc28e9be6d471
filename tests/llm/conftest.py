"""SentencePiece fixture used as the reference implementation for the tokenisation operators."""

import pytest
import sentencepiece

from martworks.llm.vocabulary import DEFAULT_MODEL, resolve_tokenizer_path


@pytest.fixture(scope="session")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(DEFAULT_MODEL)
    )
