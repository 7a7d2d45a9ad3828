"""Memory of fitting the toxicity classifier."""

from __future__ import annotations

import tracemalloc

import numpy as np

from douanier.llm import toxicity


def test_fitting_takes_little_more_memory_than_its_texts():
    # Made-up texts of 12 million characters in all.
    texts = [f"{word} " * 40_000 for word in ("lorem", "ipsum", "dolor", "conse", "adipi") for _ in range(10)]
    tracemalloc.start()
    toxicity.fit(texts, np.arange(50) < 10, 0.2, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200_000_000
