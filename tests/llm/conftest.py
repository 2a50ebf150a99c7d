import os

import pytest
import sentencepiece

from tripflow.llm.pieces import DEFAULT_MODEL


@pytest.fixture(scope="session")
def model_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def library(model_file) -> sentencepiece.SentencePieceProcessor:
    """Reference SentencePiece implementation for expected token ids and decoded text."""
    return sentencepiece.SentencePieceProcessor(model_file=model_file)
