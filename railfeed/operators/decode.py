"""Decoding poll bodies into typed disruption and calamity records.

Rules:

* A body that is not exactly one JSON value, or whose value is not an array,
  yields nothing.
* Each array element is a disruption if it fits that shape at every depth,
  else a calamity if it fits that shape, else it is rejected.  The shape
  decides; the value of ``type`` does not.
* A rejected element never removes its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.plan_tools import with_materialized
from railfeed.functions.shapes import INT, as_array, json_type, member, typed_value, with_fit
from railfeed.sources.feed import body_class, with_single_value

ELEMENT = "element"


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Each body as one message: adds ``doc``, the parsed value or null."""
    return with_single_value(responses, "body", "doc")


def parsed_snapshots(responses: DataFrame) -> DataFrame:
    """One row per body that is exactly one JSON value, with its type and array length."""
    parsed = parse_bodies(responses.select("response_id", "body")).where(F.col("doc").isNotNull())
    staged = with_materialized(parsed, "__arr", as_array(F.col("doc")))
    doc_type = F.when(F.col("__arr").isNotNull(), F.lit("array")).otherwise(json_type(F.col("doc")))
    return staged.select(
        "response_id",
        doc_type.alias("doc_type"),
        F.when(F.col("__arr").isNotNull(), F.size("__arr")).alias("n_elements"),
    )


def explode_elements(parsed: DataFrame, doc: str = "doc", keep=()) -> DataFrame:
    """One row per element of every array ``doc``, in order; non-arrays give nothing.

    Output: ``response_id``, ``pos`` (0-based) and ``element`` (VARIANT), plus ``keep``.
    """
    cols = ["response_id", *keep]
    return parsed.select(*cols, F.posexplode(as_array(F.col(doc))).alias("pos", ELEMENT))


def element_id(e: Column) -> Column:
    """The element's ``id`` member when it is an object whose id is a JSON string."""
    m = member(e, "id")
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def with_kind(elements: DataFrame, value: str = ELEMENT, out: str = "kind") -> DataFrame:
    """Add ``out``: DisruptionV3, Calamity or null, by shape.

    The calamity shape is only tried on elements that are not disruptions.
    """
    df = with_fit(elements, value, S.DISRUPTION_V3, "__is_d")
    df = with_fit(df, value, S.CALAMITY, "__is_c", only_if=~F.col("__is_d"))
    kind = F.when(F.col("__is_d"), F.lit(S.KIND_DISRUPTION)).when(
        F.col("__is_c"), F.lit(S.KIND_CALAMITY)
    )
    return df.withColumn(out, kind).drop("__is_d", "__is_c")


def classify(elements: DataFrame) -> DataFrame:
    """Add ``kind`` and ``record_id`` (null when the element fits neither shape)."""
    return with_kind(elements).withColumn(
        "record_id",
        F.when(F.col("kind").isNotNull(), F.try_variant_get(F.col(ELEMENT), "$.id", "string")),
    )


def decoded_elements(responses: DataFrame, keep=()) -> DataFrame:
    """Classified elements of every body (each body one message)."""
    return classify(explode_elements(parse_bodies(responses), keep=keep))


def keep_decoded(classified: DataFrame) -> DataFrame:
    """Only elements that decoded as a disruption or a calamity."""
    return classified.where(F.col("kind").isNotNull())


def decode_disruption_rows(elements: DataFrame) -> DataFrame:
    """Typed summary of every element fitting the disruption shape."""
    e = F.col(ELEMENT)
    sections = F.try_variant_get(
        e, "$.publicationSections", "array<struct<section:struct<stations:array<variant>>>>"
    )
    fitting = with_fit(elements, ELEMENT, S.DISRUPTION_V3, "__fit").where(F.col("__fit"))
    return fitting.select(
        "response_id",
        "pos",
        F.try_variant_get(e, "$.id", "string").alias("record_id"),
        F.try_variant_get(e, "$.type", "string").alias("record_type"),
        F.try_variant_get(e, "$.isActive", "boolean").alias("is_active"),
        F.try_variant_get(e, "$.start", "string").alias("start"),
        F.try_variant_get(e, "$.end", "string").alias("end"),
        typed_value("element:impact.value", INT).alias("impact"),
        F.size(sections).alias("n_sections"),
        F.aggregate(
            sections, F.lit(0), lambda acc, s: acc + F.size(s["section"]["stations"])
        ).alias("n_stations"),
    )


def decode_calamity_rows(elements: DataFrame) -> DataFrame:
    """Typed summary of every element fitting the calamity shape."""
    e = F.col(ELEMENT)
    fitting = with_fit(elements, ELEMENT, S.CALAMITY, "__fit").where(F.col("__fit"))
    return fitting.select(
        "response_id",
        "pos",
        F.try_variant_get(e, "$.id", "string").alias("record_id"),
        F.try_variant_get(e, "$.priority", "string").alias("priority"),
        F.try_variant_get(e, "$.url", "string").alias("url"),
        F.try_variant_get(e, "$.isActive", "boolean").alias("is_active"),
        F.size(F.try_variant_get(e, "$.buttons.items", "array<variant>")).alias("n_items"),
    )


def rejects(responses: DataFrame) -> DataFrame:
    """Bodies that are not one JSON array, and elements fitting neither shape.

    ``level`` is body or element; ``reason`` is unparsed, not_array or no_shape.
    Each body is parsed once: a bad body becomes one placeholder entry and a
    good one its elements, and a single generator unnests both.
    """
    parsed = with_materialized(
        parse_bodies(responses.select("response_id", "status_code", "body")),
        "__arr",
        as_array(F.col("doc")),
    )
    doc = F.col("doc")
    arr = F.col("__arr")
    bad = F.array(
        F.struct(
            F.lit(None).cast("int").alias("pos"),
            F.when(doc.isNull(), F.lit("unparsed")).otherwise(F.lit("not_array")).alias("reason"),
            F.lit(None).cast("variant").alias(ELEMENT),
        )
    )
    good = F.transform(
        arr,
        lambda x, i: F.struct(
            i.alias("pos"), F.lit(None).cast("string").alias("reason"), x.alias(ELEMENT)
        ),
    )
    entries = parsed.select(
        "response_id",
        "status_code",
        F.explode(F.when(arr.isNull(), bad).otherwise(good)).alias("x"),
    ).select("response_id", "status_code", "x.pos", "x.reason", F.col("x." + ELEMENT).alias(ELEMENT))
    return (
        with_kind(entries)
        .where(F.col("reason").isNotNull() | F.col("kind").isNull())
        .select(
            "response_id",
            "pos",
            F.when(F.col("reason").isNull(), F.lit("element")).otherwise(F.lit("body")).alias("level"),
            F.coalesce(F.col("reason"), F.lit("no_shape")).alias("reason"),
            "status_code",
        )
    )


__all__ = [
    "body_class",
    "classify",
    "decode_calamity_rows",
    "decode_disruption_rows",
    "decoded_elements",
    "element_id",
    "explode_elements",
    "keep_decoded",
    "parse_bodies",
    "parsed_snapshots",
    "rejects",
]
