"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The value is produced by a generator over a one-element array, which
    keeps every row (also when ``expr`` is null).  Filters on the new column
    then stay above the generator instead of being pushed below it with the
    expression copied into each predicate, which would evaluate an expensive
    expression (a regular expression, a decode, a geometry test) several
    times per row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def fail_rows(df: DataFrame, col: str, bad: Column, message: Column) -> DataFrame:
    """Stop the job at the first row where ``bad`` holds; keep rows where ``col`` is not null.

    The error is raised from the value of ``col`` itself, which the not-null
    filter must evaluate, so it cannot be skipped by reordering predicates
    or pruning columns.
    """
    checked = df.withColumn(col, F.when(bad, F.raise_error(message)).otherwise(F.col(col)))
    return checked.where(F.col(col).isNotNull())
