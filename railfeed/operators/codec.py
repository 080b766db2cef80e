"""Topic messages: tagged records in, tagged records out.

A message on an internal topic has the record id as a quoted JSON string for
key and, as value, an object with one member named by the record kind
(``{"DisruptionV3": {...}}`` or ``{"Calamity": {...}}``) holding every field
of that shape, absent optionals written as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.plan_tools import with_materialized
from railfeed.functions.shapes import fits_skeleton, member, skeleton, typed_skeleton
from railfeed.sources.feed import with_single_value

RECORD = "record"
_JSON_OPTS = {"ignoreNullFields": "false"}


def json_string_literal(text: Column) -> Column:
    """``text`` as a JSON string literal: quoted, with quote, backslash and controls escaped."""
    arr = F.to_json(F.array(text))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def read_records(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Validate tagged record messages; any other value fails the job.

    Adds ``kind`` (the tag), ``record`` (the record VARIANT), ``record_id``
    and the skeletons ``skel_d`` / ``skel_c`` used for typed access.
    """
    df = with_single_value(messages, value, "__doc")
    doc = F.col("__doc")
    n_members = F.size(F.try_variant_get(doc, "$", "map<string,variant>"))
    d, c = member(doc, S.KIND_DISRUPTION), member(doc, S.KIND_CALAMITY)
    tag = (
        F.when((n_members == 1) & d.isNotNull(), F.lit(S.KIND_DISRUPTION))
        .when((n_members == 1) & c.isNotNull(), F.lit(S.KIND_CALAMITY))
    )
    df = with_materialized(df, "__tag", tag)
    df = with_materialized(
        df,
        "__record",
        F.when(F.col("__tag") == S.KIND_DISRUPTION, d).when(F.col("__tag") == S.KIND_CALAMITY, c),
    ).drop("__doc")
    df = with_materialized(
        df, "skel_d", F.when(F.col("__tag") == S.KIND_DISRUPTION, skeleton(F.col("__record"), S.DISRUPTION_V3))
    )
    df = with_materialized(
        df, "skel_c", F.when(F.col("__tag") == S.KIND_CALAMITY, skeleton(F.col("__record"), S.CALAMITY))
    )
    ok = F.when(F.col("__tag") == S.KIND_DISRUPTION, fits_skeleton("skel_d", S.DISRUPTION_V3)).when(
        F.col("__tag") == S.KIND_CALAMITY, fits_skeleton("skel_c", S.CALAMITY)
    )
    # Kind, id and record come out of one guarded step, so no filter on them
    # can be moved ahead of the check and pass over a bad value.
    checked = F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(
            F.col("__tag").alias("kind"),
            F.try_variant_get(F.col("__record"), "$.id", "string").alias("record_id"),
            F.col("__record").alias(RECORD),
        ),
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("not a tagged record: "),
                F.coalesce(F.col(value).substr(1, 200), F.lit("null")),
            )
        )
    )
    df = with_materialized(df, "__checked", checked)
    return df.select("*", "__checked.*").drop("__tag", "__record", "__checked")


def encode_value(kind: Column, skel_d: str = "skel_d", skel_c: str = "skel_c") -> Column:
    """The tagged JSON value of a record given its kind and skeleton columns."""
    d = F.to_json(
        F.struct(typed_skeleton(skel_d, S.DISRUPTION_V3).alias(S.KIND_DISRUPTION)), _JSON_OPTS
    )
    c = F.to_json(F.struct(typed_skeleton(skel_c, S.CALAMITY).alias(S.KIND_CALAMITY)), _JSON_OPTS)
    return F.when(kind == S.KIND_DISRUPTION, d).when(kind == S.KIND_CALAMITY, c)


def encode_records(records: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` from ``record_id``, ``kind`` and the skeletons."""
    return records.withColumn("msg_key", json_string_literal(F.col("record_id"))).withColumn(
        "msg_value", encode_value(F.col("kind"))
    )


def with_skeletons(elements: DataFrame, value: str) -> DataFrame:
    """Skeletons of a classified element (``kind`` set) for typed access and encoding."""
    df = with_materialized(
        elements,
        "skel_d",
        F.when(F.col("kind") == S.KIND_DISRUPTION, skeleton(F.col(value), S.DISRUPTION_V3)),
    )
    return with_materialized(
        df, "skel_c", F.when(F.col("kind") == S.KIND_CALAMITY, skeleton(F.col(value), S.CALAMITY))
    )
