"""Poll bodies: parsing, classification and splitting into snapshots.

A poll body is text.  Most bodies are one compact JSON array, so the common
case is decided inside the JVM with a single parse: the body is wrapped as
``[ body , END ]`` where ``END`` is a sentinel string.  The wrapped text
parses to a two-element array ending in the sentinel exactly when the body is
one complete JSON value with optional white space around it (Spark's parser
ignores text after a complete value, which the sentinel makes visible).

Bodies holding several top-level values (or nothing) go through a small
Arrow-batched helper that finds the value boundaries; only those bodies are
sent to Python, the rest pass a null.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfeed.functions.plan_tools import with_materialized
from railfeed.functions.shapes import as_array

# JSON text of the sentinel string closing the probe array, and its value.
_END_JSON = '"\\u0000railfeed:end-of-body\\u0000"'
_END_VALUE = "\u0000railfeed:end-of-body\u0000"

# JSON white space.
JSON_WS = " \t\n\r"


def _probe(body: Column) -> Column:
    wrapped = F.concat(F.lit("["), body, F.lit("," + _END_JSON + "]"))
    return F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")


def with_single_value(df: DataFrame, body: str = "body", out: str = "doc") -> DataFrame:
    """Add ``out``: the parsed VARIANT when ``body`` is exactly one JSON value, else null."""
    probe = "__probe"
    staged = with_materialized(df, probe, _probe(F.col(body)))
    return with_materialized(
        staged,
        out,
        F.when(
            (F.size(F.col(probe)) == 2)
            & (F.try_variant_get(F.col(probe)[1], "$", "string") == F.lit(_END_VALUE)),
            F.col(probe)[0],
        ),
    ).drop(probe)


def is_blank(body: Column) -> Column:
    """Empty text or JSON white space only."""
    return F.length(F.trim(body, F.lit(JSON_WS))) == 0


# ---------------------------------------------------------------------------
# Splitting bodies into top-level JSON values (slow path, per body).

_WS = re.compile(r"[ \t\n\r]*")


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_decoder() -> json.JSONDecoder:
    """A JSON decoder that rejects NaN and Infinity, which are not JSON."""
    return json.JSONDecoder(parse_constant=_reject_constant)


def json_value_spans(text: str | None, decoder: json.JSONDecoder | None = None):
    """Character spans of the top-level JSON values of ``text``.

    Returns a list of ``{"start", "length"}`` (0-based), an empty list for
    blank text, and None when the text is not a sequence of complete JSON
    values separated by optional white space.
    """
    if text is None:
        return None
    decoder = decoder or strict_decoder()
    spans = []
    i = _WS.match(text, 0).end()
    n = len(text)
    while i < n:
        try:
            _, j = decoder.raw_decode(text, i)
        except (ValueError, RecursionError):
            return None
        spans.append({"start": i, "length": j - i})
        i = _WS.match(text, j).end()
    return spans


SPAN_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]
    )
)


@F.pandas_udf(SPAN_TYPE)
def _spans_udf(bodies: pd.Series) -> pd.Series:
    decoder = strict_decoder()
    return bodies.map(lambda t: json_value_spans(t, decoder))


def explode_snapshots(df: DataFrame, body: str = "body", with_text: bool = False) -> DataFrame:
    """One row per top-level JSON value of each body: ``value_index``, ``doc`` (and ``text``).

    Bodies that are not a sequence of complete JSON values, and blank
    bodies, give no rows.  ``text`` is the value's exact text without
    surrounding white space; ``doc`` its parsed VARIANT.  The generator reads
    the value array directly (not through a column), so Catalyst infers no
    filter that would evaluate the splitter twice.
    """
    probe, fast, spans = "__probe", "__fast", "__spans"
    b = F.col(body)
    staged = (
        with_materialized(df, probe, _probe(b))
        .withColumn(
            fast,
            F.coalesce(
                (F.size(F.col(probe)) == 2)
                & (F.try_variant_get(F.col(probe)[1], "$", "string") == F.lit(_END_VALUE)),
                F.lit(False),
            ),
        )
        .withColumn(spans, _spans_udf(F.when(~F.col(fast), b)))
    )

    def _entry(index, text, doc):
        fields = [index.alias("value_index"), doc.alias("doc")]
        if with_text:
            fields.append(text.alias("text"))
        return F.struct(*fields)

    one = F.array(_entry(F.lit(0), F.trim(b, F.lit(JSON_WS)), F.col(probe)[0]))

    def _piece(s, i):
        text = b.substr(s["start"] + 1, s["length"])
        return _entry(i, text, F.try_parse_json(text))

    many = F.transform(F.col(spans), _piece)
    keep = [c for c in df.columns]
    out = staged.select(*keep, F.explode(F.when(F.col(fast), one).otherwise(many)).alias("__s"))
    cols = [*keep, F.col("__s.value_index").alias("value_index"), F.col("__s.doc").alias("doc")]
    if with_text:
        cols.append(F.col("__s.text").alias("text"))
    return out.select(*cols)


def compact_json(text: Column) -> Column:
    """JSON text without the white space outside of its strings; all else stays as written."""
    string = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'  # never backtracks, so long strings are fine
    return F.regexp_replace(text, F.lit(string + r"|[ \t\n\r]++"), F.lit("$1"))


def body_class(doc: Column, body: Column) -> Column:
    """empty, array, other_json or unparsed (given ``doc`` from ``with_single_value``)."""
    return (
        F.when(is_blank(body), F.lit("empty"))
        .when(doc.isNull(), F.lit("unparsed"))
        .when(as_array(doc).isNotNull(), F.lit("array"))
        .otherwise(F.lit("other_json"))
    )


def malformed(df: DataFrame, body: str = "body") -> DataFrame:
    """Rows whose body gives no snapshots though it isn't blank, or not all (kept for inspection).

    These are bodies that are not a sequence of complete JSON values, and
    those with a value that Spark can't hold, such as one of over 128 MB.
    """
    probe, fast = "__probe", "__fast"
    b = F.col(body)
    staged = with_materialized(df, probe, _probe(b)).withColumn(
        fast,
        F.coalesce(
            (F.size(F.col(probe)) == 2)
            & (F.try_variant_get(F.col(probe)[1], "$", "string") == F.lit(_END_VALUE)),
            F.lit(False),
        ),
    )
    spans = with_materialized(staged, "__spans", _spans_udf(F.when(~F.col(fast), b)))
    unread = F.exists("__spans", lambda s: F.try_parse_json(b.substr(s["start"] + 1, s["length"])).isNull())
    return spans.where(~F.col(fast) & (F.col("__spans").isNull() | unread)).drop(probe, fast, "__spans")
