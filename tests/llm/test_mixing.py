"""Every document's number of copies, drawn again in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import xxhash

from tagatlas.llm import mixing


def copies(seed, doc_id, text, mean):
    """Invert the Poisson distribution at the number that the hash of the document gives."""
    h = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    for value in (doc_id, text):
        if value is not None:
            h = xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True) if isinstance(value, int) else value.encode(), h)
    drawn = (h >> 11) * 2.0**-53
    count, chance = 0, math.exp(-mean)
    below = chance
    while below <= drawn:
        count += 1
        chance *= mean / count
        below += chance
    return count


def test_copies_of_every_document(make_docs):
    rows = [(i, "word " * (i % 40), "large" if i % 10 else "small") for i in range(2000)] + [(None, "no id", "small"), (2001, None, "small"), (2002, "x", None)]
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len(text or "")
    weights = {s: b**0.5 for s, b in size.items()}
    expected = Counter()
    for doc_id, text, source in rows:
        mean = sum(size.values()) * weights[source] / sum(weights.values()) / size[source]
        expected[doc_id, source] += copies(17, doc_id, text, mean)
    got = Counter((r["doc_id"], r["source"]) for r in mixing.mix_sources(make_docs(rows)).collect())
    assert got == +expected
