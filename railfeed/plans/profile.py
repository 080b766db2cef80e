"""Which fields the feed really sends, of which JSON types, and since when."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.shapes import Arr, Struct
from railfeed.sources.feed import strict_decoder

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def value_paths(element: dict) -> set[tuple[str, str]]:
    """(path, JSON type) of every value inside an object, at any depth."""
    found, todo = set(), [("", element)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if value is not element else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, _TYPES[type(v)]) for p, v in inner)
        todo += inner
    return found


def shape_paths(shape, path: str = "") -> Iterator[str]:
    """Every path that a record shape has."""
    if isinstance(shape, Struct):
        for field in shape.fields:
            inner = f"{path}.{field.json_key}" if path else field.json_key
            yield inner
            yield from shape_paths(field.type, inner)
    elif isinstance(shape, Arr):
        yield f"{path}[]"
        yield from shape_paths(shape.elem, f"{path}[]")


def schema_profile(responses: DataFrame) -> DataFrame:
    """One row per path and JSON type that elements of array bodies hold, decoded or not.

    A path joins member names by "." and has "[]" for each step into an array.
    ``known`` tells whether a record shape has the path.  Each task sums up the
    bodies that it reads, so only paths and counts are shuffled.  Bodies become
    Python texts one at a time, since a batch of them can be large.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = strict_decoder()
        for batch in batches:
            found: dict = {}
            for response, body in zip(batch["response_id"].to_pylist(), batch["body"], strict=True):
                try:
                    document = decoder.decode(body.as_py())
                except (ValueError, RecursionError):
                    continue
                for element in document if isinstance(document, list) else ():
                    for key in value_paths(element) if isinstance(element, dict) else ():
                        n, low, high = found.get(key, (0, response, response))
                        found[key] = n + 1, min(low, response), max(high, response)
            names = ("path", "json_type", "n", "low", "high")
            rows = [dict(zip(names, (*key, *value), strict=True)) for key, value in found.items()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    partial = responses.where("body is not null").select("response_id", "body").mapInArrow(
        summed, "path string, json_type string, n long, low long, high long")
    known = sorted({*shape_paths(S.DISRUPTION_V3), *shape_paths(S.CALAMITY)})
    totals = partial.groupBy("path", "json_type").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    return totals.select(
        "path", "json_type", F.col("path").isin(known).alias("known"), F.col("n").alias("n_elements"),
        F.col("low").alias("first_response_id"), F.col("high").alias("last_response_id"))
