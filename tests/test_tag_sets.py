"""Frequent tag sets against counting every subset, and spelling groups."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tagatlas.operators.tag_sets import frequent_tag_sets, spelling_groups


@pytest.mark.parametrize("percent", [1, 7, 30])
def test_same_as_counting_subsets(spark, percent):
    rng = random.Random(percent)
    tags = ["sea", "Sea", "été", "a b", "c", "d", "e", "f"]
    rows = [",".join(rng.sample(tags, rng.randrange(8))) for _ in range(143)] + [None, "", ",", ",,sea,sea,", "100%", "sea,%zz", "a+b%2Csea"]
    photos = spark.createDataFrame([(r.replace(" ", "+") if r else r,) for r in rows], "user_tags string")
    sets = [{t for t in r.replace("a+b%2C", "a b,").split(",") if t} for r in rows if r and "%zz" not in r and r != "100%"]
    total = sum(1 for s in sets if s)
    counts = Counter(c for s in sets for size in range(2, 9) for c in combinations(sorted(s, key=str.encode), size))
    expected = {(",".join(c), len(c), n, n / total) for c, n in counts.items() if n >= 2 and 100 * n >= percent * total}
    assert {tuple(r) for r in frequent_tag_sets(photos, percent).collect()} == expected


def test_few_photos(spark):
    photos = spark.createDataFrame([("a,b",), (None,)], "user_tags string")
    assert frequent_tag_sets(photos).count() == 0
    assert frequent_tag_sets(photos.where("false")).count() == 0


def test_spellings(spark):
    counts = spark.createDataFrame([("New York", 5), ("newyork", 5), ("NEW  YORK", 2), ("new\tyork", 9), ("É", 1), ("é", 3), ("", 7), (" ", 4)], "tag string, n long")
    assert {tuple(r) for r in spelling_groups(counts).collect()} == {
        ("New York", "New York", 5, 12), ("newyork", "New York", 5, 12), ("NEW  YORK", "New York", 2, 12), ("new\tyork", "new\tyork", 9, 9),
        ("É", "é", 1, 4), ("é", "é", 3, 4), (" ", " ", 4, 4),
    }
