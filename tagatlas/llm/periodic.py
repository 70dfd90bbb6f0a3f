"""Find stretches of text in which the same few words repeat over and over.

A run is a stretch of words that equals itself moved by some number of words,
its period, and that holds at least four periods.  Every run contains a block
of 1, 2, 4, 8 ... words, of its period's size or up to twice as many, that
begins at a multiple of that size.  The same block also stands one period
before or after, and nowhere nearer.  So each block is asked for its nearest
occurrences on both sides; those close enough give the candidate periods, and
neighbouring blocks with one period are joined and extended to the whole run.

Sorting the suffixes of the text by doubling puts the occurrences of every
block side by side.  A wavelet tree over their places finds the nearest one in
as many steps as places have bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagatlas.llm import words as W

MIN_PERIODS = 4
MIN_WORDS = 6

# Bytes of text whose words are sorted together.  A longer text is sorted alone, with some 100 bytes of memory for each word.
PIECE_BYTES = 1 << 20

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class PlaceTree:
    """A wavelet tree over the places 0 to n - 1 in some order; all methods take arrays and answer many questions at once."""

    def __init__(self, places: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(len(places).bit_length())):
            high = (places >> bit) & 1 == 1
            packed = np.zeros(len(places) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(places) + 7) // 8] = np.packbits(high, bitorder="little")
            counts = np.bitwise_count(packed).astype(np.int64)
            self.levels.append((bit, packed, np.cumsum(counts) - counts, int(np.count_nonzero(~high))))
            places = np.concatenate((places[~high], places[high]))

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))

    def count_below(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of the places in slots ``low`` to ``high`` (excluded) are smaller than ``place``."""
        total = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            low_ones, high_ones = self._ones(packed, before, low), self._ones(packed, before, high)
            one = (place >> bit) & 1 == 1
            total += np.where(one, high - high_ones - low + low_ones, 0)
            low, high = np.where(one, zeros + low_ones, low - low_ones), np.where(one, zeros + high_ones, high - high_ones)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The place with ``k`` smaller ones among those in slots ``low`` to ``high`` (excluded)."""
        found = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            low_ones, high_ones = self._ones(packed, before, low), self._ones(packed, before, high)
            below = high - high_ones - low + low_ones
            one = k >= below
            found |= one.astype(np.int64) << bit
            k = np.where(one, k - below, k)
            low, high = np.where(one, zeros + low_ones, low - low_ones), np.where(one, zeros + high_ones, high - high_ones)
        return found


def repeated_blocks(words: np.ndarray, largest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffixes in an order that keeps the occurrences of every block together, and the blocks found more than once.

    Blocks are listed as ``size, starts, low, high`` for sizes 1, 2, 4 ... up
    to ``largest``; their occurrences are the suffixes in slots low to high.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate(([True], words[order[1:]] != words[order[:-1]]))
    group = np.empty(n + 1, np.int64)  # each suffix's first slot of those that begin alike
    group[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    group[n] = -1
    size, blocks = 1, []
    while True:
        members = np.bincount(group[:n], minlength=n)
        starts = np.arange(0, n - size + 1, size)
        starts = starts[members[group[starts]] > 1]
        blocks.append((size, starts, group[starts], group[starts] + members[group[starts]]))
        slots = np.flatnonzero(members[group[order]] > 1)
        if 2 * size > largest or not len(slots):
            return order, blocks
        suffixes = order[slots]
        keys = group[suffixes] * (n + 1) + group[np.minimum(suffixes + size, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[slots] = suffixes
        fresh = np.concatenate(([True], keys[1:] != keys[:-1]))
        group[suffixes] = np.maximum.accumulate(np.where(fresh, slots, 0))
        size *= 2


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many words from the start are equal in both."""
    n, done, step = min(len(left), len(right)), 0, 32
    while done < n:
        other = left[done : min(n, done + step)] != right[done : min(n, done + step)]
        if other.any():
            return done + int(np.argmax(other))
        done, step = min(n, done + step), 2 * step
    return n


def word_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of every run, by start and period; ``longest`` is the most words that a run can have."""
    if longest < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    order, blocks = repeated_blocks(words, longest // 2)
    tree = PlaceTree(order)
    candidates = []
    for size, starts, low, high in blocks:
        own = tree.count_below(low, high, starts)
        for side, there in ((1, own + 1 < high - low), (-1, own > 0)):
            at = starts[there]
            near = tree.smallest(low[there], high[there], own[there] + side)
            period = np.abs(near - at)
            close = (period <= size) & (2 * period > size)  # shorter periods show in smaller blocks
            begin = np.minimum(at, near)[close]
            candidates.append(np.stack((period[close], begin, begin + size), axis=1))
    found = np.concatenate(candidates)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    apart = np.concatenate(([True], (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] > found[:-1, 2])))[: len(found)]
    firsts = np.flatnonzero(apart)
    runs = set()
    reached = (0, 0)
    for i, last in zip(firsts.tolist(), [*(firsts[1:] - 1).tolist(), len(found) - 1], strict=False):
        period, begin, end = int(found[i, 0]), int(found[i, 1]), int(found[last, 2])
        if period == reached[0] and begin < reached[1]:
            continue  # in the run before
        end += _equal_ahead(words[end:], words[end + period :])
        begin -= _equal_ahead(words[:begin][::-1], words[: begin + period][::-1])
        reached = (period, end)
        if end - begin + period >= max(MIN_WORDS, MIN_PERIODS * period):
            runs.add((begin, end - begin + period, period))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words with a space after each, and the offsets that divide them."""
    sizes = ends - starts + 1
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    out = data[np.minimum(at, len(data) - 1)] if len(data) else data
    out[offsets[1:] - 1] = 0x20
    return out, offsets


def collapse_runs(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs (text, ...)`` with its ``runs`` and the text without their repeats as ``collapsed``.

    ``runs`` lists ``start, length, period`` in words, by start and period.
    ``collapsed`` has the words left, joined by single spaces, after dropping
    those that lie in a run beyond its first period.  ``columns`` are the
    columns to carry along (all if not given); result columns take
    precedence.  A null text counts as empty: no runs and an empty
    ``collapsed``.  An empty table gives an empty result.
    """
    carried = [c for c in (docs.columns if columns is None else columns) if c not in ("runs", "collapsed")]
    run_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.pieces(batches, "text", PIECE_BYTES):
            starts, ends, first = W.spans(W.IS_WORD[data], offsets)
            # Texts follow each other, each behind a mark found nowhere else, so that no run crosses them.
            marks = first[:-1] + np.arange(len(rows))
            hashes, numbers = np.unique(W.hash_spans(data, starts, ends), return_inverse=True)
            words = np.insert(numbers, first[:-1], len(hashes) + np.arange(len(rows)))
            runs = word_runs(words, int(np.diff(first).max(initial=0)))
            text = np.searchsorted(marks, runs[:, 0], "right") - 1
            runs[:, 0] -= text + 1  # the word's number without the marks
            steps = np.zeros(len(starts) + 1, np.int64)
            np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
            np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
            runs[:, 0] -= first[text]
            left, places = _joined(data, starts[kept], ends[kept])
            of_text, cuts = np.searchsorted(text, np.arange(len(rows) + 1)), places[np.searchsorted(kept, first)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in carried] + [
                    pa.array([[dict(zip(RUN.names, r, strict=True)) for r in runs[a:b].tolist()] for a, b in zip(of_text[:-1], of_text[1:], strict=True)], run_type),
                    pa.array([left[a : max(a, b - 1)].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()).cast(pa.string()),
                ],
                names=[*carried, "runs", "collapsed"],
            )

    schema = T.StructType([docs.schema[c] for c in carried]).add("runs", T.ArrayType(RUN)).add("collapsed", T.StringType())
    return docs.select(*dict.fromkeys([*carried, "text"])).mapInArrow(find, schema)


def _longest(runs: str) -> Column:
    return F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs (doc_id, text)`` the number of runs, the longest one and digests of all runs and of the text without repeats.

    Of equally long runs the first counts, then the one with the shorter
    period; a text without runs has nulls there.
    """
    found = collapse_runs(docs, ["doc_id"]).withColumn("longest", _longest("runs"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
