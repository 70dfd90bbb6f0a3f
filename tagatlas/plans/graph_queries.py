"""Queries over the tag co-occurrence graph of all photo records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import graph, tags
from tagatlas.sources.tables import read_table


def record_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """``tags``: the set of non-empty tags of every record with a decodable tag field, repeats kept."""
    photos = read_table(spark, folder, "photos").select("user_tags")
    present = photos.where(F.col("user_tags").isNotNull() & (F.col("user_tags") != ""))
    listed = tags.decoded_tag_list(present)
    return listed.select(graph.tag_set(F.col("tag_list")).alias("tags"))


def tag_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of every non-empty tag in the co-occurrence graph."""
    sets = record_tag_sets(spark, folder)
    return graph.pagerank(spark, graph.nodes_of(sets), graph.cooccurrence_edges(sets))


def tag_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the co-occurrence graph, named by their smallest tag."""
    sets = record_tag_sets(spark, folder)
    return graph.connected_components(spark, graph.nodes_of(sets), graph.cooccurrence_edges(sets))
