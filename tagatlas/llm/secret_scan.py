"""Find passwords, keys and tokens in texts.

Some secrets have a known form: a value assigned to a telling name, an access
key with a fixed start, a long hexadecimal number.  Others only look random.
For those, a window slides over each long string without spaces, and the
Shannon entropy of its characters is kept up to date from their counts.  What
counts as random depends on the characters that the string is made of.
Strings of well-known harmless forms are on an allow-list and not reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagatlas.sources.tables import read_table

# Kinds of known form, in the order in which spans with one start are listed.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_LENGTH = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_NUMBER = re.compile(r"[0-9a-f]{32,}")
KNOWN_KINDS = ["assign", "access", "hex"]

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)

# The first class that holds all characters of a string is its own.  A window is random from this
# entropy in bits on; 20 random characters of the class seldom have less, and prose hardly ever more.
CLASSES = [
    ("random_hex", re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+"), 3.0),
    ("random_letters", re.compile(r"(?=.*[a-z])(?=.*[A-Z])[A-Za-z]+"), 4.0),
    ("random_mixed", re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).+"), 3.8),
]
KINDS = KNOWN_KINDS + [name for name, _, _ in CLASSES]

# Harmless forms: web addresses, mail addresses, file paths of plain words, UUIDs, characters in order and placeholders.
# Each begins at most once in a string of its characters, so that scanning stays linear.
ALLOWED = (
    r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s\"'<>]+",
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+",
    r"(?<![A-Za-z0-9+/_=-])/?[A-Za-z]++[0-9]{0,3}(?:/[A-Za-z]++[0-9]{0,3})+(?![A-Za-z0-9+/_=-])",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:abcdefghij|0123456789|1234567890|example|placeholder|changeme)",
)

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

# c * log2(c) for each count c in a window, in whole steps, so that sums are exact however long a string is.
_STEPS = 1 << 24
_WEIGHTS = [0] + [round(c * math.log2(c) * _STEPS) for c in range(1, WINDOW + 1)]


def random_stretches(text: str, least: float) -> Iterator[tuple[int, int]]:
    """Stretches covered by windows of ``WINDOW`` characters with an entropy of ``least`` bits or more."""
    most = WINDOW * (math.log2(WINDOW) - least) * _STEPS
    counts = Counter(text[:WINDOW])
    total = sum(_WEIGHTS[c] for c in counts.values())
    start = end = -1
    for at in range(len(text) - WINDOW + 1):
        if at:
            for c, step in ((text[at - 1], -1), (text[at + WINDOW - 1], 1)):
                total += _WEIGHTS[counts[c] + step] - _WEIGHTS[counts[c]]
                counts[c] += step
        if total <= most:
            if at > end and end >= 0:
                yield start, end
                start = -1
            start, end = (at if start < 0 else start), at + WINDOW
    if end >= 0:
        yield start, end


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the secrets of known form; ``kind`` is a place in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_NUMBER.finditer(text)]
    return found


def random_secrets(text: str, known: list[tuple[int, int, int]], allowed: re.Pattern | None) -> Iterator[tuple[int, int, int]]:
    """``start, kind, end`` of the random stretches that lie in no known secret and touch no allowed string."""
    known = sorted(known)
    known_starts, known_ends = [x for x, _, _ in known], list(accumulate((y for _, _, y in known), max))
    harmless = None
    for candidate in CANDIDATE.finditer(text):
        string = candidate.group()
        kind = next((i for i, (_, form, _) in enumerate(CLASSES) if form.fullmatch(string)), None)
        if kind is None:
            continue
        for a, b in random_stretches(string, CLASSES[kind][2]):
            start, end = candidate.start() + a, candidate.start() + b
            before = bisect_right(known_starts, start)
            if before and known_ends[before - 1] >= end:
                continue
            if harmless is None:
                harmless = [m.span() for m in allowed.finditer(text)] if allowed else []
            touched = bisect_left(harmless, (end, 0))
            if not touched or harmless[touched - 1][1] <= start:
                yield start, len(KNOWN_KINDS) + kind, end


def find_secrets(docs: DataFrame, columns: list[str] | None = None, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Every row of ``docs (text, ...)`` with ``secrets``, an array of ``kind, start, end``.

    Places count code points from 0, ``end`` excluded; spans come by start,
    then in the order of ``KINDS``.  Spans of different kinds may overlap, but
    a random stretch inside a secret of known form is not listed again.
    ``allowed`` are patterns of harmless strings; they only suppress random
    stretches.  ``columns`` are the columns to carry along (all if not given);
    one named ``secrets`` gives way to the result.  A null or empty text has
    no secrets, and an empty table gives an empty result.
    """
    carried = [c for c in (docs.columns if columns is None else columns) if c != "secrets"]
    harmless = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                known = known_secrets(text)
                spans = sorted([*known, *random_secrets(text, known, harmless)])
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in carried] + [pa.array(found, kind_type)], names=[*carried, "secrets"])

    schema = T.StructType([docs.schema[c] for c in carried]).add("secrets", T.ArrayType(SPAN))
    return docs.select(*dict.fromkeys([*carried, "text"])).mapInArrow(scan, schema)


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each known kind, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"), ["doc_id"])
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KNOWN_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(_of_kinds(*KNOWN_KINDS)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
