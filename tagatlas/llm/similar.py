"""Groups of near-duplicate texts by an exact grouped prefix join on word shingles.

A text is the set of its distinct 5-word shingles.  Two texts are linked if
at least 80% of the shingles of both together are in both.  Shingles are put
in one global order, rare ones first.  Linked texts must then share one of
their first shingles (their prefix), so only texts that meet there are
compared.  Texts of equal size and prefix form one group, which stands in the
join once; groups are expanded to their members for the comparison.

Groups of copies stay linear.  First, where texts meet, each is compared
only with a few likely partners, and the links found give components.  Texts
that meet others outside their component are then compared with those, unless
what both have left where they first meet is too little for a link: first
where few texts meet, which joins most copies that share an edit, and then
where many do.  So every pair of texts in different components has been ruled
out.  Texts that share no more than a phrase or a passage have too little left,
and so has a copy with many edits of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.llm import words as W
from tagatlas.llm.storage import Scratch, stored
from tagatlas.operators.graph import connected_components
from tagatlas.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80

# Shingles are counted in this many buckets to tell common ones; the order needs no exact counts.
BUCKETS = 1 << 22

# Bytes of text hashed at once; small, since sorting shingles takes many times the space of their text.
PIECE_BYTES = 1 << 20

# Prefix shingles that a task sorts at once, about.
PART_SHINGLES = 1 << 20

# Where more texts than this meet, pairs are listed only after the links found elsewhere have joined components.
FEW_TEXTS = 32

# Bits of the filter that spares unneeded texts the shuffle.
FILTER_BITS = 1 << 24


def _least(n):
    """The shingles that a set of ``n`` must share with any linked set."""
    return (n * PERCENT + 99) // 100


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, in sixths of a power of two, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int32)
        for _, data, offsets in W.pieces(batches, "text", PIECE_BYTES):
            hashes = W.ngram_hashes(W.word_hashes(data, offsets)[0], SHINGLE_WORDS)
            np.add.at(total, (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), 1)
        for part in range(0, BUCKETS, 1 << 14):
            counts = np.minimum(total[part : part + (1 << 14)], 65535).astype(np.uint16)  # beyond that, a task's count only says common
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 14, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), np.uint16)
        levels = np.minimum(np.rint(6 * np.log2(total + 1)), 255).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "levels": [levels.tobytes()]})

    # One byte for each bucket reaches this process, however large the corpus.
    parts = docs.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, levels binary")
    levels = np.zeros(BUCKETS, np.uint8)
    for row in parts.collect():
        levels[row["part"] : row["part"] + (1 << 14)] = np.frombuffer(row["levels"], np.uint8)
    return levels


def prefixes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, prefix_key, prefix`` for every row; keys are null without words."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64(BUCKETS - 1)
        for rows, data, offsets in W.pieces(batches, "text", PIECE_BYTES):
            hashes, first = W.word_hashes(data, offsets)
            sizes, keys, prefix_keys, found = [], [], [], []
            for a, b in zip(first[:-1], first[1:], strict=True):
                shingles = W.shingle_set(hashes[a:b], SHINGLE_WORDS)
                n = len(shingles)
                order = levels.value[shingles & mask].astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8)
                order.sort()
                prefix = order[: n - _least(n) + 1].view(np.int64) if n else None
                sizes.append(n)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if n else None)
                prefix_keys.append(xxhash.xxh3_64_intdigest(prefix.tobytes()) - (1 << 63) if n else None)
                found.append(prefix)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                "prefix_key": pa.array(prefix_keys, pa.int64()), "prefix": pa.array(found, pa.list_(pa.int64())),
            })

    schema = "doc_id long, n_shingles long, set_key binary, prefix_key long, prefix array<long>"
    return docs.select("doc_id", "text").mapInArrow(sets, schema)


def can_be_similar(n_a: Column, place_a: Column, n_b: Column, place_b: Column) -> Column:
    """Whether two sets of ``n_a`` and ``n_b`` shingles can be linked, if the first one that they share has these places.

    From there on they can share no more than either has left.
    """
    most = F.least(n_a - place_a, n_b - place_b)
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & ((100 + PERCENT) * most >= PERCENT * (n_a + n_b))


def meetings(groups: DataFrame) -> DataFrame:
    """``token, first, previous, leader, n, place``: the prefix shingles found in more than one group.

    ``first`` is the smallest group of similar size that the group meets
    there, ``previous`` the next smaller one; either may be the group itself.
    Both have ``x`` (the group) and its own ``n`` and ``place``.

    Shingles travel in blocks, one for each range of hashes, since a row for
    each would cost many times as much to move and sort.  The number of
    ranges grows with the corpus, so that a range stays small.
    """
    total = groups.agg(F.sum(F.size("prefix"))).first()[0] or 0
    parts = total // PART_SHINGLES + 1
    columns = {"token": np.int64, "leader": np.int64, "n": np.int32, "place": np.int32}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("prefix"))).astype(np.int64)
            for piece in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.cumsum(sizes) // PART_SHINGLES)) + 1):
                if not len(piece):
                    continue
                rows, size = batch.slice(piece[0], len(piece)), sizes[piece]
                token = np.asarray(rows.column("prefix").flatten())
                part = (token & 0xFFFFFFFF) % parts
                order = np.argsort(part, kind="stable")
                place = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
                values = [token, *(np.repeat(np.asarray(rows.column(c)), size) for c in ("leader", "n")), place]
                found, first = np.unique(part[order], return_index=True)
                ends = np.append(first[1:], len(token))
                blocks = {"part": pa.array(found, pa.int64())}
                for (name, kind), value in zip(columns.items(), values, strict=True):
                    value = value.astype(kind)[order]
                    blocks[name] = pa.array([value[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict(blocks)

    def shared(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [[W.utf8(batch.column(c))[0].view(kind) for c, kind in columns.items()] for batch in batches]
        rows = [np.concatenate(column) for column in zip(*blocks, strict=True)]
        del blocks
        order = np.argsort(rows[0])
        same = np.diff(rows[0][order]) == 0
        order = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        rows = [x[order] for x in rows]
        order = np.lexsort((rows[1], rows[2], rows[0]))
        token, leader, n, place = (x[order].astype(np.int64) for x in rows)
        at = np.arange(len(token))
        previous = np.where(np.concatenate(([False], token[1:] == token[:-1]))[: len(at)], at - 1, at)
        firsts = np.empty(len(at), np.int64)
        head, head_token, head_n = 0, None, 0
        for i, (t, size, least) in enumerate(zip(token.tolist(), n.tolist(), _least(n).tolist(), strict=True)):
            if t != head_token or head_n < least:
                head, head_token, head_n = i, t, size
            firsts[i] = head
        for start in range(0, len(at), 1 << 16):
            here = slice(start, start + (1 << 16))
            first, before = (
                pa.StructArray.from_arrays([pa.array(x[g[here]]) for x in (leader, n, place)], names=["x", "n", "place"]) for g in (firsts, previous)
            )
            yield pa.RecordBatch.from_pydict(
                {"token": token[here], "first": first, "previous": before, "leader": leader[here], "n": n[here], "place": place[here]}
            )

    group = "struct<x: long, n: long, place: long>"
    blocks = groups.select("leader", "n", "prefix").mapInArrow(deal, "part long, " + ", ".join(f"{c} binary" for c in columns))
    return blocks.groupBy("part").applyInArrow(shared, f"token long, first {group}, previous {group}, leader long, n long, place long")


def likeliest(met: DataFrame) -> DataFrame:
    """``x, y``: for each group y, up to three others that it meets at most tokens and may be linked with.

    They are chosen among the first and the next smaller group at each token
    and the token's hub: the group that meets others at most tokens.  In a
    set of edited copies that is the text they come from, as every edit
    brings shingles found nowhere else.
    """
    degrees = met.groupBy("leader").agg(F.count(F.lit(1)).alias("degree"))
    hub = F.max(F.struct("degree", F.col("leader").alias("x"), "n", "place")).over(Window.partitionBy("token"))
    kinds = F.explode(F.array(*(F.struct(F.lit(i).alias("kind"), f"{c}.x", f"{c}.n", f"{c}.place") for i, c in enumerate(("first", "previous", "hub")))))
    found = met.join(degrees, "leader").withColumn("hub", hub).select("leader", "n", "place", kinds.alias("to")).where(
        (F.col("to.x") != F.col("leader")) & can_be_similar(F.col("n"), F.col("place"), F.col("to.n"), F.col("to.place"))
    )
    counts = found.groupBy("leader", "to.kind", "to.x").agg(F.count(F.lit(1)).alias("times"))
    best = counts.groupBy("leader", "kind").agg(F.max(F.struct("times", "x"))["x"].alias("x"))
    return best.select("x", F.col("leader").alias("y"))


def _with_text(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents in ``pairs (a, b)`` and perhaps some others; a bit table of fixed size tells most apart."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            for c in ("a", "b"):
                table[place(batch.column(c))] = True
        yield pa.RecordBatch.from_pydict({"bits": [np.packbits(table).tobytes()]})

    def place(ids: pa.Array) -> np.ndarray:
        return (W.mix(np.asarray(ids).astype(np.uint64)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)

    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pairs.coalesce(8).mapInArrow(bits, "bits binary").toLocalIterator():
        table |= np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            yield batch.filter(pa.array(known[place(batch.column("doc_id"))]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(some, "doc_id long, text string")


def linked(docs: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Those of the distinct ``pairs (a, b)`` of doc_ids whose texts are similar enough, stored as ``name``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(np.diff(W.utf8(batch.column(c))[1]) for c in ("text_a", "text_b"))
            for piece in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.cumsum(sizes) // PIECE_BYTES)) + 1):
                rows = batch.slice(piece[0], len(piece)) if len(piece) else batch
                sets = []
                for column in ("text_a", "text_b"):
                    hashes, first = W.word_hashes(*W.utf8(rows.column(column)))
                    sets.append([W.shingle_set(hashes[x:y], SHINGLE_WORDS) for x, y in zip(first[:-1], first[1:], strict=True)])
                right = []
                for x, y in zip(*sets, strict=True):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    right.append(both > 0 and 100 * both >= PERCENT * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], names=["a", "b"]).filter(pa.array(right, pa.bool_()))

    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.stored(_with_text(docs, pairs), "compared-texts")
        both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return stored(docs.sparkSession, both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").distinct(), name)


def _components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``rep, component, size`` for every id in ``links (a, b)``."""
    ends = links.select(F.col("a").alias("tag")).unionByName(links.select(F.col("b").alias("tag"))).distinct()
    edges = links.select(F.least("a", "b").alias("tag_a"), F.greatest("a", "b").alias("tag_b"))
    found = connected_components(spark, ends, edges).withColumnRenamed("tag", "rep")
    return stored(spark, found, "text-components")


def _mixed(places: DataFrame, found: DataFrame) -> DataFrame:
    """Those of ``places (token, rep, ...)`` where several components meet, with the ``largest`` one and the number of ``texts`` there."""
    here = Window.partitionBy("token")
    labelled = places.join(found, "rep", "left").withColumns({"component": F.coalesce("component", "rep"), "size": F.coalesce("size", F.lit(1))})
    return labelled.withColumns({
        "largest": F.max(F.struct("size", "component")).over(here)["component"], "texts": F.count(F.lit(1)).over(here),
        "low": F.min("component").over(here), "high": F.max("component").over(here),
    }).where("low < high").drop("low", "high", "size")


def _with_rest(places: DataFrame) -> DataFrame:
    """Adds ``rest``: the shingles from a place on that a text can share with one of another component whose prefix ends no earlier.

    Both then have all shared shingles of this text's prefix in their
    prefixes, so they meet there; what it has besides is its own.
    Texts of one group have equal prefixes, which others need not share.
    """
    onwards = Window.partitionBy("rep").orderBy(F.desc("place"))
    outside = F.ceil(PERCENT * F.col("n") / 100) - 1
    return places.withColumn("rest", F.when(F.col("place") < 0, F.col("n")).otherwise(outside + F.count(F.lit(1)).over(onwards)))


def _still_possible(places: DataFrame) -> DataFrame:
    """``a, b``: the texts of different components that may be linked, if one of the mixed ``places`` is the first that they share.

    Those outside the largest component of a place are paired with all others there.
    """
    one, two = places.where("component != largest").alias("s"), places.alias("t")
    rest = F.when(F.col("s.last") <= F.col("t.last"), F.col("s.rest")).otherwise(F.col("t.rest"))
    return one.join(two, F.col("s.token") == F.col("t.token")).where(
        (F.col("s.component") != F.col("t.component"))
        & ((F.col("t.component") == F.col("t.largest")) | (F.col("s.rep") < F.col("t.rep")))
        & can_be_similar(F.col("s.n"), F.col("s.place"), F.col("t.n"), F.col("t.place"))
        & ((100 + PERCENT) * rest >= PERCENT * (F.col("s.n") + F.col("t.n")))
    ).select(F.least("s.rep", "t.rep").alias("a"), F.greatest("s.rep", "t.rep").alias("b")).distinct()


def _linked_classes(spark: SparkSession, docs: DataFrame, rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rep, component, size`` for every class of equal shingle sets that is linked with another."""
    usable = rows.where("n_shingles > 0 and doc_id is not null")
    with Scratch(spark) as scratch:
        groups = usable.groupBy(F.col("n_shingles").alias("n"), "prefix_key").agg(
            F.min("doc_id").alias("leader"), F.first("prefix").alias("prefix"),
            F.element_at(F.first("prefix"), -1).bitwiseXOR(F.lit(-1 << 63)).alias("last"),  # shingles are in unsigned order
        )
        groups = scratch.stored(groups, "text-groups")
        met = scratch.stored(meetings(groups), "text-meetings")
        leaders = groups.select("n", "prefix_key", "leader", "last")
        members = scratch.stored(classes.join(leaders, ["n", "prefix_key"]).select("rep", "n", "leader", "last"), "text-members")

        # A doc_id with several texts links their classes.
        own = usable.join(classes.select("set_key", "rep"), "set_key").groupBy("doc_id")
        repeated = own.agg(F.min("rep").alias("a"), F.collect_set("rep").alias("reps")).where(F.size("reps") > 1)
        repeated = repeated.select("a", F.explode("reps").alias("b")).where("a < b")

        first = likeliest(met).unionByName(
            members.select(F.col("leader").alias("x"), F.col("rep").alias("y"))
        ).where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        compared = scratch.stored(first, "text-pairs")
        links = linked(docs, compared, "text-links").unionByName(repeated)
        found = _components(spark, links)

        places = met.select("token", "leader", "place").unionByName(
            members.where("rep != leader").select(F.col("leader").alias("token"), "leader", F.lit(-1).cast("long").alias("place")).distinct()
        )
        placed = places.join(members, "leader").withColumn("token", F.struct("token", (F.col("place") < 0).alias("group"))).drop("leader")
        open_places = scratch.stored(_with_rest(_mixed(placed, found)).drop("component", "largest"), "text-open-places")
        for some in (F.col("texts") <= FEW_TEXTS, F.col("texts") > FEW_TEXTS):
            possible = _still_possible(_mixed(open_places.where(some).drop("texts"), found))
            possible = scratch.stored(possible.join(compared, ["a", "b"], "left_anti"), "text-rest")
            if possible.isEmpty():
                continue
            compared = compared.unionByName(possible)
            more = linked(docs, possible, "text-more-links")
            if not more.isEmpty():
                links = links.unionByName(more)
                found = _components(spark, links)
        return found


def similar_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text, ...)``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  A text of fewer than five words is one shingle; a null text
    or one without words has none and is linked with nothing.  Rows that
    repeat a doc_id count as one document with the links of all its texts.
    Rows without a doc_id are linked with nothing and have no component.  An
    empty table gives an empty result.
    """
    rows = stored(spark, prefixes(docs), "text-prefixes")
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("prefix_key").alias("prefix_key")
    )
    classes = stored(spark, classes, "text-classes")
    found = _linked_classes(spark, docs, rows, classes)
    labelled = classes.join(found, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("component_id"))
    return rows.join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_groups(spark, read_table(spark, folder, "documents"))
