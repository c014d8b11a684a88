from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers import the library too; they start with the first session.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")])
)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, near copies, odd white space, nulls, repeated rows and ids."""
    words = [f"w{i}" for i in range(120)]
    long = " ".join(words)
    rows = [
        (1, long, "en", "x"), (2, long, "en", "x"), (3, long + " w120", "en", "x"), (4, "short one.", "en", "y"),
        (4, "short one.", "en", "y"), (5, None, None, None), (6, "", "en", None), (None, "no id here", None, "z"),
        (7, "  two  spaces \n\n and\ttabs ", "de", "z"), (7, "the same id again, with a longer text", "de", "z"),
        (8, " ".join(words * 300), "de", "z"), (9, "Éa ß 12 'll <|endoftext|> \U0001F44D", "fr", "__digest"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, __keep string").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
