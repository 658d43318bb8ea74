"""Shared fixtures for the training-data operator tests."""

import pytest

from lexmill.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()
