"""Remove passages of 100 or more bytes that already occur earlier in the corpus.

A byte goes if some 100-byte string that covers it also starts earlier: in a
document with a smaller doc_id, or earlier in the same one.

Comparing every 100-byte string would take one row for each byte.  Instead,
each string is found by an anchor: the 32 bytes in it with the smallest hash,
which are the same wherever the string occurs.  Anchors are some 35 bytes
apart.  Where an anchor's whole surroundings occurred before, all its strings
did.  Only where one anchor has different surroundings (mostly at the ends of
repeated passages) are the strings themselves compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.llm import words as W
from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR  # bytes of a string that can lie on one side of its anchor

KEY = ["doc_id", "text_key"]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and hashes of the surroundings of a text's anchors."""
    if len(text) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none
    parts = W.Substrings(text)
    at = np.arange(len(text) - ANCHOR + 1)
    values = parts.hashes(at, at + ANCHOR)
    smallest = _sliding(values, REACH + 1, np.minimum)
    # A place is an anchor if it holds the smallest hash of any string around it.
    padded = np.concatenate((np.zeros(REACH, np.uint64), smallest, np.zeros(REACH, np.uint64)))
    places = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == values)
    low, high = np.maximum(places - REACH, 0), np.minimum(places + LENGTH, len(text))
    around = W.mix(parts.hashes(low, high) + (places - low).astype(np.uint64))
    return places, values[places].view(np.int64), around.view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in W.pieces(batches, "text"):
        found = [anchors(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        row = pa.array(np.repeat(np.arange(len(rows)), [len(x[0]) for x in found]))
        place, anchor, around = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(row), rows.column("text_key").take(row), pa.array(place.astype(np.int32)), pa.array(anchor), pa.array(around)],
            names=[*KEY, "place", "anchor", "around"],
        )


def _snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the listed places of each text."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            rows = batch.slice(start, 500)
            data, offsets = W.utf8(rows.column("text"))
            lists = [np.array(x.as_py(), np.int64) for x in rows.column("places")]
            row = np.repeat(np.arange(len(rows)), [len(x) for x in lists])
            place = np.concatenate(lists)
            low = np.maximum(place - REACH, 0) + offsets[row]
            high = np.minimum(place + LENGTH + offsets[row], offsets[row + 1])
            anchor = np.concatenate([np.array(x.as_py(), np.int64) for x in rows.column("anchors")])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), rows.column("text_key").take(pa.array(row)), pa.array(low - offsets[row]), pa.array(anchor),
                 pa.array([data[a:b].tobytes() for a, b in zip(low, high, strict=True)], pa.binary())],
                names=[*KEY, "low", "anchor", "snippet"],
            )


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that an earlier snippet of the same anchor holds; snippets come by anchor, then in corpus order."""
    last, seen, seen_where = None, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for batch in batches:
        anchor, low = np.asarray(batch.column("anchor")), np.asarray(batch.column("low"))
        data, offsets = W.utf8(batch.column("snippet"))
        counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        row = np.repeat(np.arange(len(batch)), counts)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[row] + inside
        hashes = W.mix(W.Substrings(data).hashes(starts, starts + LENGTH) ^ anchor[row].view(np.uint64))
        # Snippets of one text can overlap, so a string may come twice without being repeated.
        text = W.mix(np.asarray(batch.column("doc_id").fill_null(-(1 << 63))).view(np.uint64)) ^ np.asarray(batch.column("text_key")).view(np.uint64)
        where = W.mix(text[row] + (low[row] + inside).astype(np.uint64))
        known, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        source = where[first]
        if last == anchor[0] and len(seen):
            at = np.minimum(np.searchsorted(seen, known), len(seen) - 1)
            source = np.where(seen[at] == known, seen_where[at], source)
        repeated = source[which] != where
        own = np.unique(which[anchor[row] == anchor[-1]])
        fresh, fresh_where = known[own], source[own]
        if last == anchor[-1]:
            fresh, at = np.unique(np.concatenate((seen, fresh)), return_index=True)
            fresh_where = np.concatenate((seen_where, fresh_where))[at]
        last, seen, seen_where = anchor[-1], fresh, fresh_where
        found = np.flatnonzero(repeated)
        if len(found):
            begins = np.concatenate(([True], (np.diff(found) > 1) | (np.diff(row[found]) > 0)))
            a, b = found[begins], found[np.concatenate((begins[1:], [True]))]
            at = pa.array(row[a])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(low[row[a]] + inside[a]), pa.array(low[row[a]] + inside[b] + LENGTH)],
                names=[*KEY, "start", "end"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end``: spans of bytes to remove; they may overlap."""
    spark = docs.sparkSession
    rows = docs.mapInArrow(_anchor_rows, "doc_id long, text_key long, place int, anchor long, around long")
    by_anchor = Window.partitionBy("anchor")
    occurrence = F.struct(*KEY, "place")
    first = F.first(occurrence).over(Window.partitionBy("anchor", "around").orderBy(*KEY, "place"))
    marked = stored(
        spark,
        rows.withColumn("again", ~first.eqNullSafe(occurrence))
        .withColumn("low", F.min("around").over(by_anchor)).withColumn("high", F.max("around").over(by_anchor))
        .where("again or low < high").drop("low", "high"),
        "repeated-anchors",
    )
    # Spans may reach beyond the end of a text by less than a string; whoever applies them stops there.
    whole = marked.where("again").select(
        *KEY, F.greatest(F.col("place") - REACH, F.lit(0)).cast("long").alias("start"), (F.col("place") + LENGTH).cast("long").alias("end")
    )
    open_places = marked.where("not again").groupBy(*KEY).agg(F.collect_list(F.struct("place", "anchor")).alias("found"))
    snippets = _by_document(docs, open_places.select(*KEY, F.col("found.place").alias("places"), F.col("found.anchor").alias("anchors")), "inner")
    snippets = snippets.select(*KEY, "text", "places", "anchors").mapInArrow(_snippets, "doc_id long, text_key long, low long, anchor long, snippet binary")
    ordered = snippets.repartition("anchor").sortWithinPartitions("anchor", *KEY, "low")
    return whole.unionByName(ordered.mapInArrow(_repeated_strings, "doc_id long, text_key long, start long, end long"))


def _by_document(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    return docs.join(other, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), how).drop("_id", "_key")


def remove_repeats(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs (doc_id, text, ...)`` with its text cut, and what was cut.

    Adds ``n_bytes, n_removed, n_spans`` and ``kept_sha256`` (of the bytes
    left).  ``columns`` are the columns of ``docs`` to carry along (all if not
    given; result columns take precedence).  In the text, a character that
    loses some of its bytes goes whole.  A null text stays null and counts as
    empty.  Rows that repeat a doc_id with another text follow each other in
    the order of a checksum; rows equal in both are one document and are cut
    alike.  Rows without a doc_id come before all others.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    carried = [c for c in (docs.columns if columns is None else columns) if c not in added]
    # The other columns travel in one struct, so that their names cannot clash with those used here.
    others = [c for c in carried if c != "text"]
    keyed = docs.select(
        F.struct(*others or [F.lit(0).alias("none")]).alias("_row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_key"),
    )
    one_each = keyed.select(*KEY, "text")
    spans = stored(spark, repeated_spans(one_each), "repeated-spans").groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    schema = keyed.select("_row", "text").schema
    for name in added[:3]:
        schema = schema.add(name, "long")
    schema = schema.add(added[3], "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                data, offsets = W.utf8(rows.column("text"))
                texts, numbers, digests = [], [], []
                for a, b, spans, null in zip(offsets[:-1], offsets[1:], rows.column("_spans"), rows.column("text").is_null(), strict=True):
                    text = data[a:b]
                    steps = np.zeros(len(text) + 1, np.int64)
                    for span in spans.as_py() or ():
                        steps[span["start"]] += 1
                        steps[min(span["end"], len(text))] -= 1
                    gone = np.cumsum(steps[:-1]) > 0
                    kept = text[~gone].tobytes()
                    n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                    numbers.append((len(text), int(np.count_nonzero(gone)), n_spans))
                    digests.append(hashlib.sha256(kept).hexdigest())
                    texts.append(None if null.as_py() else kept.decode("utf-8", "ignore"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_row"), pa.array(texts, pa.string())]
                    + [pa.array(x, pa.int64()) for x in zip(*numbers, strict=True)] + [pa.array(digests, pa.string())],
                    names=["_row", "text", *added],
                )

    left = _by_document(keyed, spans, "left").select("_row", "text", "_spans").mapInArrow(cut, schema)
    return left.select(*[F.col(c) if c == "text" else F.col("_row")[c].alias(c) for c in carried], *added)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after removing passages that occur earlier."""
    return remove_repeats(read_table(spark, folder, "documents"), columns=["doc_id"])
