"""Helpers for tables that the tests build; every row and text in them is made up."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text, lang, source) rows, with a column that operators also use inside."""

    def build(rows):
        return spark.createDataFrame([(*r, len(r[1] or ""), "own") for r in rows], DOCS + ", component string")

    return build


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


#: Rows that every operator must bear: nulls, empty and blank texts, repeated rows, a very long word, a long text.
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "one", "en", None), (4, "one", "en", None),
    (5, "x" * 30_000, "en", "a"), (6, "word and more éß世\U0001f600 <|endoftext|>  two  spaces \n lines ", "fr", "b"),
    (7, "many words in a long text " * 5_000, "en", "a"), (None, "no id", "en", "b"), (None, None, None, None),
]
