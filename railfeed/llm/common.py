"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from railfeed.session import checkpoint_root, configure
from railfeed.sources.tables import read_table

# A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus folder, in a session prepared for the operators."""
    configure(spark)
    return read_table(spark, folder, name)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, read from there from now on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def type_of(df: DataFrame, column: str) -> str:
    """Name of a column's type, for the schema of a function's result."""
    return df.schema[column].dataType.simpleString()


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def group_name(col: Column) -> Column:
    """A never-null grouping text: null is a group apart from every real value."""
    return F.coalesce(F.concat(F.lit("="), col.cast("string")), F.lit("null"))


def _hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_hashable(f.dataType) for f in kind.fields)
    if isinstance(kind, ArrayType):
        return _hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def hash_inputs(df: DataFrame) -> list[Column]:
    """All columns in a form that can be hashed: those that hold maps or variants as JSON."""
    named = [(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return [col if _hashable(kind) else F.to_json(col) for col, kind in named]


def row_digest(df: DataFrame) -> Column:
    """A hash over all columns, to order rows that tie elsewhere."""
    return F.xxhash64(*hash_inputs(df))


def bucket_count(rows: int, rows_per_bucket: int) -> int:
    return max(1, -(-rows // rows_per_bucket))


def with_sums_before(
    df: DataFrame, group: str, bucket: str, order: Sequence[Column], value: Column, out: str
) -> DataFrame:
    """Add ``out``, the sum of ``value`` over a group's earlier rows, and ``out_total``.

    Rows are taken by ``bucket``, then ``order``.  A window over a whole group
    would put it in one task, so sums per bucket are aggregated first and
    only rows of one bucket are sorted together; the caller sizes the buckets.
    ``group`` and ``bucket`` must not be null.
    """
    per_bucket = df.groupBy(group, bucket).agg(F.sum(value).alias("__sum"))
    before = per_bucket.select(
        group,
        bucket,
        (F.sum("__sum").over(Window.partitionBy(group).orderBy(bucket)) - F.col("__sum")).alias("__before"),
        F.sum("__sum").over(Window.partitionBy(group)).alias(f"{out}_total"),
    )
    earlier = (
        Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.join(before, [group, bucket])
        .withColumn(out, F.col("__before") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .drop("__before")
    )


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, for larger tables: compressed Parquet in the same shared folder."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, values: DataFrame, key: str, sizes: DataFrame, parts: int = 64) -> DataFrame:
    """``rows`` left-joined with ``values`` (one row per ``key``), with large groups in many tasks.

    ``sizes`` has the number of rows as ``n`` per ``key``.  Groups with over a
    thousandth of all rows are fewer than 1000; only their names are sent to
    every task.  Their rows, and those without a key, are dealt over ``parts``
    tasks, and a large group's values are copied to each.
    """
    total = sizes.where(F.col(key).isNotNull()).agg(F.sum("n")).first()[0] or 0
    large = F.broadcast(sizes.where(F.col("n") > total / 1000).select(key, F.lit(True).alias("__large")))
    spread = F.coalesce("__large", F.col(key).isNull())
    dealt = rows.withColumn("__digest", row_digest(rows)).join(large, key, "left").withColumn(
        "__part", F.when(spread, F.pmod("__digest", F.lit(parts)).cast("int")).otherwise(0)
    ).drop("__large", "__digest")
    copied = values.join(large, key, "left").withColumn(
        "__part", F.explode(F.when(F.col("__large"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    ).drop("__large")
    return dealt.join(copied, [key, "__part"], "left").drop("__part")


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group; no large group lands in one task.

    ``groups`` has one row per ``key`` and its number of rows as ``size``.
    Groups with over a thousandth of all rows are fewer than 1000 and are
    sent to every task; the others are joined by their key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) > total / 1000))
    small = groups.where(F.col(size) <= total / 1000)
    rest = rows.join(large.select(key), key, "left_anti").join(small, key)
    return rows.join(large, key).unionByName(rest)
