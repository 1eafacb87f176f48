"""Features of texts for the toxicity classifier."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from fleetlens.llm import toxicity


def test_features_of_a_batch_are_packed():
    letters = "abcdefghijklmnop"
    # Made-up words, other ones in each text.
    texts = [" ".join(f"{a}{b}{letters[i % 16]}{letters[i // 16]}word" for a in letters for b in letters) for i in range(100)]
    tracemalloc.start()
    found = toxicity.features_array(pa.array([*texts, None, ""]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [sorted(toxicity.text_features(t)) for t in [*texts, None, ""]]
    # As Python strings the features of all texts would take more than five times as much as they do packed.
    assert peak < found.nbytes
