from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for Spark's Python workers

# Made-up texts with what tables really hold: nulls, blanks, repeats, a null id, one very long word.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "Don't stop, it's 42 o'clock! Café ΣΑΣ"), (4, "a second text of this id"),
       (None, "no id at all here"), (5, "word " * 6000), (6, "x" * 5000), (7, "word " * 6000), (7, "word " * 6000)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in ODD], "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
