import os

import pytest

#: Made-up rows for the tests: ordinary, null, empty, blank, odd characters, repeated text, one very long text.
ODD_TEXTS = [
    "The quick brown fox, it's 42 years old.\nIt jumps!", None, "", " \t\n ", "Ünïcode ÄÖ ß ﬁ İstanbul Σίσυφος",
    "a b　c ́d é <|endoftext|> x<|startoftext|>y \x1c\x1d \x85 ﻿ 漢字かな 🙂🙂 don't WE'LL",
    "same text twice over", "same text twice over", "word " * 20000 + "end", "#$%&*|<> *** ### $$$", "\x00nul 'S 's ''ll",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with the odd texts and columns whose names clash with those of the operators."""
    rows = [(i, t, "x", 7, "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n long, token string")


@pytest.fixture(scope="session")
def small_docs(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return spark.read.parquet(f"{root}/sf0.001/documents.parquet")
