"""First (or last) row per key under an explicit order.

The feed's rule is "first version per id wins": later versions are dropped
even when they changed.  Arrival order is carried as columns, so the result
does not depend on partitioning.  ``row_number() == 1`` is planned by Spark as
a group limit on both sides of the shuffle, so each map task sends at most
one row per key: a hot id costs one row per task, not all its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` (ascending, nulls first)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the highest ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
