"""Learning from first versions: disruption duration and planned maintenance.

Examples are the first decoded version of every disruption.  Features are
read from the record with column expressions (counts, offsets in minutes,
hours, flags), assembled into vectors and fed to Spark ML gradient-boosted
trees, which train as distributed jobs.  Records whose id ends in 0 or 1 are
held out for evaluation; the rest train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfeed.functions.shapes import INT, typed_value
from railfeed.functions.times import feed_epoch_seconds, minutes_between
from railfeed.operators.decode import ELEMENT

_MISSING = -1.0


def _minutes(later, earlier):
    return (later - earlier) / F.lit(60.0)


def _n(path: str):
    return F.coalesce(F.size(F.try_variant_get(F.col(ELEMENT), path, "array<variant>")), F.lit(0)).cast("double")


def features(first: DataFrame) -> DataFrame:
    """Numeric features of each first version (no end, period or timespan texts)."""
    e = F.col(ELEMENT)
    start_txt = F.try_variant_get(e, "$.start", "string")
    start = feed_epoch_seconds(start_txt)
    fetched = F.unix_seconds("fetched_at")
    release = feed_epoch_seconds(F.try_variant_get(e, "$.releaseTime", "string"))
    registered = feed_epoch_seconds(F.try_variant_get(e, "$.registrationTime", "string"))
    sections = F.try_variant_get(
        e, "$.publicationSections", "array<struct<section:struct<stations:array<variant>>>>"
    )
    n_stations = F.aggregate(sections, F.lit(0), lambda acc, s: acc + F.size(s["section"]["stations"]))

    def num(c):
        return F.coalesce(c.cast("double"), F.lit(_MISSING))

    return first.select(
        "record_id",
        F.try_variant_get(e, "$.type", "string").alias("type"),
        start_txt.alias("start"),
        F.try_variant_get(e, "$.end", "string").alias("end"),
        num(_minutes(start, fetched)).alias("f_lead"),
        num(F.substring(start_txt, 12, 2)).alias("f_hour"),
        num(F.dayofweek(F.to_date(F.substring(start_txt, 1, 10)))).alias("f_dow"),
        num(_minutes(start, release)).alias("f_release_lead"),
        num(_minutes(start, registered)).alias("f_registered_lead"),
        num(typed_value("element:impact.value", INT)).alias("f_impact"),
        num(typed_value("element:summaryAdditionalTravelTime.maximumDurationInMinutes", INT)).alias("f_extra_max"),
        num(typed_value("element:summaryAdditionalTravelTime.minimumDurationInMinutes", INT)).alias("f_extra_min"),
        num(F.size(sections)).alias("f_sections"),
        num(n_stations).alias("f_stations"),
        _n("$.timespans").alias("f_timespans"),
        _n("$.alternativeTransportTimespans").alias("f_alt_spans"),
        num(F.try_variant_get(e, "$.isActive", "boolean").cast("int")).alias("f_active"),
        num(F.try_variant_get(e, "$.local", "boolean").cast("int")).alias("f_local"),
        num(F.try_variant_get(e, "$.period", "variant").isNotNull().cast("int")).alias("f_has_period"),
    )


FEATURES = [
    "f_lead",
    "f_hour",
    "f_dow",
    "f_release_lead",
    "f_registered_lead",
    "f_impact",
    "f_extra_max",
    "f_extra_min",
    "f_sections",
    "f_stations",
    "f_timespans",
    "f_alt_spans",
    "f_active",
    "f_local",
    "f_has_period",
]


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint the (small) example table so training rounds do not re-decode the feed."""
    from railfeed.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_test(record_id) -> F.Column:
    return F.substring(record_id, -1, 1).isin("0", "1")


def predict_duration(first: DataFrame, seed: int = 7) -> DataFrame:
    """Train on non-test ids, predict minutes for the test ids."""
    df = features(first).withColumn(
        "actual_minutes", minutes_between(F.col("start"), F.col("end"))
    ).where(F.col("actual_minutes").isNotNull())
    df = _cut(
        df.withColumn("f_maintenance", (F.col("type") == "MAINTENANCE").cast("double")).withColumn(
            "label", F.col("actual_minutes").cast("double")
        )
    )
    cols = FEATURES + ["f_maintenance"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            GBTRegressor(lossType="absolute", maxIter=40, maxDepth=5, seed=seed),
        ]
    ).fit(df.where(~is_test(F.col("record_id"))))
    scored = model.transform(df.where(is_test(F.col("record_id"))))
    return scored.select("record_id", "actual_minutes", F.col("prediction").alias("predicted_minutes"))


def classify_planned(first: DataFrame, seed: int = 7) -> DataFrame:
    """Train on non-test ids, predict planned maintenance (type unread) for test ids."""
    df = features(first).withColumn(
        "f_span", F.coalesce(minutes_between(F.col("start"), F.col("end")).cast("double"), F.lit(_MISSING))
    ).withColumn("f_has_end", F.col("end").isNotNull().cast("double"))
    df = _cut(
        df.withColumn("is_planned", F.coalesce(F.col("type") == "MAINTENANCE", F.lit(False))).withColumn(
            "label", F.col("is_planned").cast("double")
        )
    )
    cols = FEATURES + ["f_span", "f_has_end"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            GBTClassifier(maxIter=30, maxDepth=4, seed=seed),
        ]
    ).fit(df.where(~is_test(F.col("record_id"))))
    scored = model.transform(df.where(is_test(F.col("record_id"))))
    return scored.select(
        "record_id", "is_planned", (F.col("prediction") > 0.5).alias("predicted_planned")
    )
