"""Sharding and source mixing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagatlas.llm import mixing, sharding


def brute_best_fit(sizes, capacity):
    rooms, placed = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        if not fits:
            rooms.append(capacity)
            fits = [(capacity, len(rooms) - 1)]
        placed[i] = min(fits)[1]
        rooms[placed[i]] -= sizes[i]
    return placed


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_decreasing_matches_a_scan(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 60) for _ in range(rng.randint(0, 200))]
    assert sharding.best_fit_decreasing(sizes, 100) == brute_best_fit(sizes, 100)


def test_best_fit_with_given_shards_ends_near_equal():
    rng = random.Random(3)
    sizes = [rng.randint(1, 500) for _ in range(3000)]
    load = Counter()
    for size, shard in zip(sizes, sharding.best_fit_decreasing(sizes, -(-sum(sizes) // 24), 24), strict=True):
        load[shard] += size
    # The capacity is the mean rounded up, so the last shard may lack up to one byte for each shard.
    assert len(load) == 24 and max(load.values()) - min(load.values()) <= 24


def test_shards(spark, make_docs):
    rng = random.Random(5)
    texts = ["é" * rng.randint(0, 300) + str(i) for i in range(600)]
    rows = [*enumerate(texts), *((1000 + i, texts[i % 40]) for i in range(200))]
    # A third of the rows hold one text, which no shard can take whole.
    rows += [(2000 + i, "same text again" * 20) for i in range(400)] + [(None, None), (None, ""), (7, texts[7])]
    got = sharding.shard_documents(spark, make_docs(rows), n_shards=8).collect()
    assert Counter((r["doc_id"], r["text_crc32"], r["size"]) for r in got) == Counter(
        (i, zlib.crc32((t or "").encode()), len((t or "").encode()) + 8) for i, t in rows
    )
    slots, load, groups = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
        groups[r["text_crc32"]].add(r["shard"])
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) < 1.02 * min(load.values())
    assert [len(s) > 1 for s in groups.values()].count(True) == 1  # only the oversized group is divided


def test_shards_by_capacity_and_of_nothing(spark, make_docs):
    docs = make_docs([(i, "x" * 92) for i in range(10)] + [(i, str(i) + "y" * 41) for i in range(10, 20)])
    shards = {r["shard"] for r in sharding.shard_documents(spark, docs, capacity=1000).collect()}
    assert len(shards) == 2
    assert sharding.shard_documents(spark, docs.where("doc_id < 0"), n_shards=4).count() == 0


def test_mixing_reaches_the_target_shares(make_docs):
    rows = [(i, f"text {i} " + "x" * 50, "big" if i % 10 else "small") for i in range(6000)] + [(None, None, None), (9001, "", "none")]
    mixed = mixing.mix_sources(make_docs(rows), {"big": 1.0, "small": 1.0}).cache()
    size = {r["source"]: r["b"] for r in mixed.groupBy("source").agg(F.sum(F.octet_length("text")).alias("b")).collect()}
    assert abs(size["big"] / size["small"] - 1) < 0.12
    copies = Counter(r["doc_id"] for r in mixed.where("source = 'small'").collect())
    mean = sum(copies.values()) / 600
    spread = sum((copies.get(i, 0) - mean) ** 2 for i in range(0, 6000, 10)) / 600
    assert 4 < mean < 6 and 0.8 < spread / mean < 1.2  # a Poisson distribution's variance is its mean
    again = mixing.mix_sources(make_docs(rows), {"big": 1.0, "small": 1.0})
    assert again.exceptAll(mixed).count() == 0 and mixed.exceptAll(again).count() == 0
    order = [r["doc_id"] for r in mixed.select("doc_id").limit(400).collect()]
    assert order != sorted(order, key=lambda i: i or 0)


def test_mixing_odd_tables(make_docs):
    docs = make_docs([(1, "a", None), (1, "a", None), (2, None, "b"), (3, "ccc", "c")]).withColumn("copy", F.lit("own"))
    assert mixing.mix_sources(docs.where("doc_id < 0")).count() == 0
    got = mixing.mix_sources(docs, epochs=40.0)
    assert set(got.columns) == set(docs.columns) | {"rate"}
    counts = Counter(r["source"] for r in got.collect())
    assert counts[None] > 20 and counts["c"] > 20
    assert "Python" not in got._jdf.queryExecution().toString() and "Arrow" not in got._jdf.queryExecution().toString()
