"""Synthetic text and document generators for tests."""

from __future__ import annotations

import random

from tests.support.tables import create_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def random_words(seed, n_words):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_sentences(seed, n_words):
    """Generate synthetic text in eight-word sentences."""
    words = random_words(seed, n_words)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def make_documents(spark, rows, clashing=()):
    """Create a documents DataFrame from ``(doc_id, text)`` rows.

    ``clashing`` lists extra columns whose names collide with those used by the operator under test.
    """
    docs = create_dataframe(spark, "doc_id bigint, text string", rows)
    return docs.selectExpr("*", *(f"'own' AS {name}" for name in clashing))
