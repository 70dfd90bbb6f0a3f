"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Vectors are packed into blocks with one row of numbers for each dimension.
Scores of a block are built up dimension block by dimension block.  What the
remaining dimensions can still add is at most the product of the remaining
lengths of both vectors; candidates that cannot reach the k-th best lower
bound any more are dropped, and the rest are moved together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

SCALE = 256
CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
DIMENSIONS_PER_STEP = 16

# Blocks that meet in one group: all queries of a group are in memory at once, and from so many groups on, these get more candidates.
QUERY_BLOCKS_TOGETHER = 64
CANDIDATE_BLOCKS_TOGETHER = 16
GROUPS = 64

# Sums of products below this are exact as doubles.
EXACT = 2.0**53

BLOCK_SCHEMA = "block int, n int, ids binary, numbers binary"
FOUND = pa.schema([(c, pa.int64()) for c in ("query", "query_id", "vec_id", "score")])


def _packed(vectors: DataFrame, per_block: int, dimensions: int) -> DataFrame:
    """One row for each block of vectors: ids, and whole numbers laid out dimension by dimension."""
    n_blocks = max(1, math.ceil(vectors.count() / per_block))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for batch in batches:
            vector = batch.column("embedding")
            ends = np.asarray(vector.offsets, dtype=np.int64)
            lengths = np.diff(ends)
            numbers = np.zeros((len(batch), dimensions), np.int64)
            row = np.repeat(np.arange(len(batch)), lengths)
            place = np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], lengths)
            values = np.asarray(vector.values)[ends[0] : ends[-1]].astype(np.float64)
            numbers[row, place] = np.floor(values * SCALE)
            ids.append(np.asarray(batch.column("vec_id")))
            parts.append(numbers)
        if ids:
            block = np.concatenate(parts).T.copy()
            # Most vectors need only two bytes a number.
            width = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or -np.iinfo(t).max <= block.min(initial=0) and block.max(initial=0) <= np.iinfo(t).max)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": pa.array([block.shape[1]], pa.int32()),
                "ids": [np.concatenate(ids).astype("<i8").tobytes()], "numbers": [block.astype(width).tobytes()],
            })

    return stored(vectors.sparkSession, vectors.repartition(n_blocks).mapInArrow(pack, BLOCK_SCHEMA), "vector-blocks")


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """For each query (a column), the places and scores of its ``k`` best other columns of ``block``, ties to the smaller id."""
    dims = len(block)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * dims
    kind = np.float64 if largest < EXACT else np.int64
    queries, block = queries.astype(kind), np.ascontiguousarray(block.astype(kind))
    steps = list(range(0, dims, DIMENSIONS_PER_STEP))

    def left(vectors: np.ndarray) -> np.ndarray:
        """Length of what remains of each vector from each step on, a little rounded up."""
        squares = np.add.reduceat(vectors.astype(np.float64) ** 2, steps, axis=0)
        return np.sqrt(np.concatenate((np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, vectors.shape[1]))))) * (1 + 1e-9)

    query_left, block_left = left(queries), left(block)
    dense = (len(steps) + 1) // 2  # few candidates can be dropped before half of the dimensions are in
    middle = steps[dense] if dense < len(steps) else dims
    scores = queries[:middle].T @ block[:middle]
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(ids != query_ids[q])
        total = scores[q][alive]
        for step in range(dense, len(steps) + 1):
            if len(alive) > k:
                reach = query_left[step, q] * block_left[step][alive]
                least = np.partition(total - reach, len(alive) - k)[len(alive) - k]
                stays = total + reach >= least - 0.5
                alive, total = alive[stays], total[stays]
            if step < len(steps):
                rows = slice(steps[step], steps[step] + DIMENSIONS_PER_STEP)
                total = total + queries[rows, q] @ block[rows][:, alive]
        best = np.lexsort((ids[alive], -total))[:k]
        yield alive[best], total[best].astype(np.int64)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row, the ``k`` rows of other ids with the highest scores.

    ``vectors (vec_id, embedding, ...)``: each component x counts as
    floor(256 x).  Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without an id; shorter vectors count
    as filled up with zeros.  Equal scores rank by smaller vec_id.  Repeated
    rows are rows of their own, as queries and as candidates.  An empty table
    gives an empty result.

    Every block of queries meets every block of candidates in one of many
    groups of bounded size; only each pair's ``k`` best are shuffled on.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    dimensions = max(1, usable.agg(F.max(F.size("embedding"))).first()[0] or 0)
    candidates = _packed(usable, CANDIDATES_PER_BLOCK, dimensions)
    queries = _packed(usable.where(is_query), QUERIES_PER_BLOCK, dimensions)
    last = candidates.agg(F.max("block")).first()[0] or 0
    last_asked = queries.agg(F.max("block")).first()[0] or 0
    together = min(CANDIDATE_BLOCKS_TOGETHER, max(1, (last + 1) // GROUPS))

    def blocks(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for number, n, ids, numbers in zip(*(table.column(c) for c in ("block", "n", "ids", "numbers")), strict=True):
            raw = numbers.as_py()
            width = len(raw) // (dimensions * n.as_py())
            yield number.as_py(), np.frombuffer(ids.as_py(), "<i8"), np.frombuffer(raw, f"<i{width}").reshape(dimensions, -1).astype(np.int64)

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = [pa.RecordBatch.from_pylist([], FOUND)]
        for _, ids, block in blocks(offered):
            for number, own, wanted in blocks(asked):
                best = list(best_in_block(wanted, own, block, ids, k))
                counts = [len(places) for places, _ in best]
                found.append(pa.RecordBatch.from_arrays([
                    pa.array(np.repeat((number << 32) + np.arange(len(own)), counts)), pa.array(np.repeat(own, counts)),
                    pa.array(np.concatenate([ids[places] for places, _ in best])), pa.array(np.concatenate([score for _, score in best])),
                ], schema=FOUND))
        return pa.Table.from_batches(found)

    # Both sides are dealt by group, so no machine ever gets all copies of the queries.
    part = F.floor(F.col("block") / QUERY_BLOCKS_TOGETHER).cast("int")
    asked = queries.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(last // together))).alias("group"))
    offered = candidates.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(last_asked // QUERY_BLOCKS_TOGETHER))).alias("part"), F.floor(F.col("block") / together).cast("int").alias("group")
    )
    best = asked.groupBy("group", "part").cogroup(offered.groupBy("group", "part")).applyInArrow(search, "query long, query_id long, vec_id long, score long")
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all embeddings of every embedding whose id is divisible by 50."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
