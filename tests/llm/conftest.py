"""Shared vocabulary and sample corpus fixtures for the LLM tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece

from crowdtone.llm.queries import TOKENIZER_FILE, load_production_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="session")
def library():
    model_path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="session")
def corpus(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
