"""Small tables for the text operators. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " ", "a", "Ünï çödé 漢字 \U0001F600", "x" * 5000, "\n\n\t ", "tab\there  twice", "same text", "same text"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows and ids, very long words, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 2 else None, 0.5, "kept") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "a", "en", 0.5, "kept"), (None, "no id at all", "en", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, ids string")


@pytest.fixture(scope="session")
def prose():
    """A function that makes repeatable text of ``words`` words from a list of syllables."""
    def make(seed: int, words: int, syllables=("ta", "re", "mon", "is", "ker", "ul", "da", "fe", "gor", "in")) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words))
    return make
