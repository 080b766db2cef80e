"""Helpers that keep expensive expressions evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_materialized(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` holding ``expr``, evaluated exactly once per row.

    Catalyst pushes filters below projections and substitutes each alias with
    its expression.  For an expensive expression (parsing a whole poll body,
    casting a record to its skeleton) referenced several times by a later
    filter, that repeats the work per reference.  Producing the value through
    a one-element generator makes it an attribute of its own that later
    filters can reference but not inline.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
