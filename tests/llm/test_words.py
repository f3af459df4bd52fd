import tracemalloc

import pyarrow as pa

from acervo.llm import words


def test_hashing_takes_little_memory_and_does_not_depend_on_its_pieces(monkeypatch):
    texts = pa.array(["some words é\tand  more " * 100_000, None, " ", "x" * 700_000, "some words"])
    tracemalloc.start()
    found = words.split_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(found.data)
    assert found.hashes[:2].tolist() == found.hashes[-2:].tolist()
    monkeypatch.setattr(words, "_HASHED_BYTES", 1 << 40)
    whole = words.split_words(texts)
    assert (whole.hashes == found.hashes).all() and len(whole.hashes) == 500_003
