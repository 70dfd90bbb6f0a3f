"""Repeat documents so that their sources reach target weights, in a global random order.

The target share of a source divided by its share of the text is the mean
number of times that each of its documents should appear.  Each document
draws its own count from a Poisson distribution with that mean: a hash of
the document and the seed gives a uniform number, which the distribution's
cumulative sums turn into a count.  Everything is a Spark SQL expression,
so a repeated run or a recomputed task gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

# Without given weights, a source's target share follows its text bytes to this power.
FLATTENING = 0.5


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the upper 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _poisson_steps(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... until the rest is negligible; summed in logs, so any mean works."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("sums"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(
            log_p.alias("log_p"),
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + F.exp(log_p))).alias("sums"),
        )

    return F.aggregate(F.sequence(F.lit(1), most), start, add, lambda acc: acc["sums"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """``source, rate``: the mean number of copies of a document of each source.

    ``weights`` are target shares of the output's text bytes; they are scaled
    to the sources present, and a source not named gets none.  Without them,
    the shares follow the square root of the bytes, which lifts small
    sources.  The output holds ``epochs`` times the input's bytes on average.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit("")))).cast("double").alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(FLATTENING))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(value))).otherwise(weight)
    # A source without any text cannot reach a share: its rows keep a mean of one copy.
    sizes = sizes.withColumn("weight", F.when(F.col("bytes") > 0, weight).otherwise(F.lit(0.0)))
    totals = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    rate = F.lit(float(epochs)) * F.col("all_bytes") * F.col("weight") / F.col("all_weights") / F.col("bytes")
    return sizes.join(F.broadcast(totals)).select(
        "source", F.when(F.col("bytes") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(F.lit(1.0)).alias("rate")
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """The rows of ``docs (doc_id, text, source, ...)``, each repeated by its own count, in random order.

    Adds ``copy`` (1, 2, ... for the copies of a row) and ``rate`` (the mean
    of its source), replacing columns of those names.  Rows without a source
    form a source of their own.  Rows with equal doc_id and text draw equal
    counts.  A null text counts as empty; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c not in ("copy", "rate")]
    # The row travels in one struct, so that its names cannot clash with those used here.
    rows = docs.select(F.struct(*kept).alias("_row"), "source", _uniform(F.lit(seed), F.col("doc_id"), F.col("text")).alias("_drawn"))
    # Stored, its size is known, and Spark broadcasts it unless there are very many sources.
    rates = stored(docs.sparkSession, source_rates(docs, weights, epochs), "source-rates").select(
        F.col("source").alias("_source"), "rate",
        F.when(F.col("rate") > 0, _poisson_steps(F.col("rate"))).otherwise(F.array(F.lit(1.0))).alias("_steps"),
    )
    order = F.xxhash64(F.lit(seed + 1), "_row.doc_id", "_row.text", "copy")
    return (
        rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .select("_row", "rate", F.size(F.filter("_steps", lambda s: s <= F.col("_drawn"))).alias("_count"))
        .where(F.col("_count") > 0)
        .select("_row", "rate", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("copy"))
        .withColumn("_order", order)
        .repartition("_order")
        .sortWithinPartitions("_order")
        .select("_row.*", "copy", "rate")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated towards flattened source weights, in a global random order."""
    return mix_sources(read_table(spark, folder, "documents"))
