"""Fixtures for the text corpus operator tests."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from aislewise.llm.byte_bpe import ByteBpe
from aislewise.sources.tables import load


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the reference tokenizer used to verify all encodings."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def vocabulary(tokenizer: Tokenizer) -> ByteBpe:
    return ByteBpe(tokenizer.to_str())


@pytest.fixture(scope="session")
def sample_documents(spark: SparkSession, shop: str) -> DataFrame:
    """Load 1,000 synthetic documents in four languages."""
    return load(spark, shop, "documents")
