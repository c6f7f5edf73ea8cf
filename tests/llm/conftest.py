from __future__ import annotations

import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

#: Made-up texts with nothing, blanks, control characters, other scripts, repeats and great length.
ODD_TEXTS = [None, "", " \n\t ", "\x00\x1c", "a", "日本語 テスト 🎉", "one two three four", "it's 12 O'Clock!! ## | x",
             "ΟΔΟΣ Σας", "</s><|endoftext|> end", "same words here again " * 30, "same words here again " * 30,
             "long " * 40_000]


@pytest.fixture()
def odd_docs(spark):
    """Rows with odd texts, null labels, a row twice, and columns named like those that operators add."""
    rows = [(i, t, "en" if i % 2 else None, f"src{i % 2}" if i % 3 else None, -1.0, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, removed string")
