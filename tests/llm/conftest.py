import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too; they inherit this when the session's JVM starts.
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")])

ODD_TEXTS = [
    None, "", " \t\n", "x", "one two", "Same text here now", "Same text here now", "naïve café 🙂 日本語 " * 3,
    "12 + 34 = 46 !!!", "a" * 5000, "word " * 3000, "</s> <|endoftext|> [INST]", "line\nline\n\nline one two",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with null, empty, long and repeated texts and columns of awkward names."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", i, "kept") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, whole int, score string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
