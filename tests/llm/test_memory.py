"""What a task holds while it reads texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from affinity.llm import text


def test_words_of_many_texts_need_little_memory(monkeypatch):
    monkeypatch.setattr(text, "_tables", {})
    texts = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    n_words = sum(int(np.sum(part.words(text.NOT_WHITE).counts)) for part in text.slices(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_words == 4000 * 250
    assert peak < 16 * 2**20
