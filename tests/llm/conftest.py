import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from issuemill.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def library_ids():
    """Provide a reference encoder that converts a full text to token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Path to a realistic corpus of 200 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> list[str]:
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
