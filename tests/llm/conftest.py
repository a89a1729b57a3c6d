import os

import pytest

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "je", "ki") for b in ("lor", "mis", "nep", "rud", "sat", "tov", "wex")]


@pytest.fixture
def prose():
    """Made-up text of ``n`` words, always the same for a seed."""
    import random

    def make(seed, n):
        own = random.Random(seed)
        return " ".join(own.choice(WORDS) + str(own.randrange(50)) for _ in range(n))

    return make


@pytest.fixture
def documents(spark):
    """A table of (doc_id, text) with columns whose names clash with results."""

    def make(rows):
        return spark.createDataFrame([(i, t, 1.5, 7) for i, t in rows], "doc_id long, text string, score double, n_words int")

    return make


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")
