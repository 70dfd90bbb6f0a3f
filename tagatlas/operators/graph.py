"""The tag co-occurrence graph: pairs, PageRank and connected components.

Two different tags are linked when a record holds both; the weight of a link
is the number of records holding the pair.  Pairs are generated inside each
record with array functions (no shuffle, no self-join) and then counted with
map-side combining.  The iterative algorithms run as DataFrame joins and
aggregations, and cut their lineage with reliable checkpoints in the
session's checkpoint folder, so a lost executor recomputes at most a few
iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.session import checkpoint_root

# Node tables up to this many rows (a tag and a number, some 40 bytes each)
# are broadcast into the edge joins; larger ones are joined by a shuffle.
MAX_BROADCAST_NODES = 1_000_000

# Iterations between two reliable checkpoints of an iterative algorithm.
CHECKPOINT_EVERY = 8

# PageRank measures its convergence every few iterations (each check is a job).
CHECK_EVERY = 4


def tag_set(tag_list: Column) -> Column:
    """The distinct non-empty tags of a record, sorted."""
    return F.array_sort(F.array_distinct(F.array_remove(tag_list, "")))


def tag_pairs(sets: DataFrame, tags: str = "tags", keep: list[str] | None = None) -> DataFrame:
    """One row ``tag_a < tag_b`` per pair of different tags of each record's tag set.

    The set is sorted, so the partners of the tag at position i are the
    elements after it: each tag is exploded with its position and then the
    slice behind it is exploded, all as generated code.
    """
    keep = keep or []
    ordered = sets.select(*keep, F.array_sort(F.array_distinct(F.col(tags))).alias("_s"))
    firsts = ordered.select(*keep, "_s", F.posexplode("_s").alias("_i", "tag_a"))
    return firsts.select(
        *keep, "tag_a", F.explode(F.slice(F.col("_s"), F.col("_i") + 2, F.size("_s"))).alias("tag_b")
    )


def cooccurrence_edges(sets: DataFrame, tags: str = "tags") -> DataFrame:
    """``tag_a, tag_b, w``: records holding both tags, one row per unordered pair."""
    return tag_pairs(sets, tags).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("w"))


def nodes_of(sets: DataFrame, tags: str = "tags") -> DataFrame:
    """``tag``: every distinct non-empty tag."""
    return sets.select(F.explode(F.col(tags)).alias("tag")).where(F.col("tag") != "").distinct()


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_NODES else df


def _checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


# Links per partition of the iterated link table.
LINKS_PER_PARTITION = 500_000


def _link_partitions(spark: SparkSession, n_links: int) -> int:
    """Enough partitions for ``LINKS_PER_PARTITION`` links each, at most the shuffle setting."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(most, -(-n_links // LINKS_PER_PARTITION)))


def pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-5, max_iter: int = 500) -> DataFrame:
    """``tag, rank``: weighted PageRank over the undirected co-occurrence graph.

    A node spreads its rank over its links in proportion to their weights;
    nodes without links (dangling) spread theirs evenly over all nodes.  The
    result sums to 1.  Iterates until no rank moves by more than ``tol``
    relative to its value; if that takes over ``max_iter`` iterations, it
    raises an error.

    The link table is partitioned by destination once and checkpointed, so
    each iteration is one map-side join with the current ranks (broadcast
    when the node count allows) followed by an aggregation that needs no
    shuffle.  A dangling node has no links in an undirected graph, so all
    dangling nodes carry the same rank; it is tracked as a scalar.
    """
    nodes = _checkpoint(spark, nodes.select("tag"))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    edges = _checkpoint(spark, edges)
    directed = edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "w").unionByName(
        edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "w")
    )
    out_weight = directed.groupBy("src").agg(F.sum("w").alias("out_w"))
    parts = _link_partitions(spark, 2 * edges.count())
    links = _checkpoint(
        spark,
        directed.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "dst"),
    )
    n_linked = out_weight.count()
    n_dangling = n_nodes - n_linked
    base = (1.0 - damping) / n_nodes
    linked = _checkpoint(spark, out_weight.select(F.col("src").alias("tag"), F.lit(1.0 / n_nodes).alias("rank")))
    dangling_rank = 1.0 / n_nodes
    for it in range(1, max_iter + 1):
        spread = damping * (n_dangling * dangling_rank) / n_nodes
        ranks = _maybe_broadcast(linked.select(F.col("tag").alias("src"), F.col("rank").alias("r")), n_linked)
        new_linked = (
            links.join(ranks, "src")
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
            .select(F.col("dst").alias("tag"), (F.lit(base + spread) + F.lit(damping) * F.col("c")).alias("rank"))
        )
        new_linked = _checkpoint(spark, new_linked) if it % CHECKPOINT_EVERY == 0 else new_linked.cache()
        new_dangling = base + spread
        if it % CHECK_EVERY == 0 or it == max_iter:
            stats = (
                new_linked.join(linked.withColumnRenamed("rank", "old"), "tag")
                .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("moved"))
                .first()
            )
            moved = max(stats["moved"] or 0.0, abs(new_dangling - dangling_rank) / new_dangling if n_dangling else 0.0)
        else:
            moved = None
        linked.unpersist()
        linked, dangling_rank = new_linked, new_dangling
        if moved is not None and moved <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tol} after {max_iter} iterations")
    dangling = nodes.select("tag").join(linked.select("tag"), "tag", "left_anti").withColumn("rank", F.lit(dangling_rank))
    return linked.select("tag", "rank").unionByName(dangling)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalized(pairs: DataFrame) -> DataFrame:
    """Undirected edges ``a < b`` from directed pairs ``(x, y)``, without self loops or repeats."""
    return (
        pairs.where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    d = _both_ways(edges)
    smallest = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalized(d.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    own = smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalized(moved.unionByName(own))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``tag, component, size``: component is the smallest tag of the connected component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn
    the graph into stars around each component's smallest node in a
    logarithmic number of rounds, with every step linear in the number of
    edges.  Each round is checkpointed.  Raises an error if the graph still
    changes in round ``max_rounds``.
    """
    nodes = _checkpoint(spark, nodes.select("tag"))
    current = _checkpoint(spark, edges.select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b")))
    for _ in range(max_rounds):
        updated = _checkpoint(spark, _small_star(_large_star(current)))
        changed = updated.exceptAll(current).limit(1).count() + current.exceptAll(updated).limit(1).count()
        current = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    # Every node now links only to its component's smallest node.
    labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    labelled = nodes.join(labels, nodes["tag"] == labels["u"], "left").select(
        "tag", F.coalesce(F.col("component"), F.col("tag")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("tag", "component", "size")
