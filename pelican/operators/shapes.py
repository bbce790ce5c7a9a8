"""The fields that JSON bodies really have: every path with its JSON types and how often it occurs."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .events import PR_FIELDS

SHAPES_SCHEMA = "event_id bigint, source string, event_name string, shape string, reason string"
FIELDS_SCHEMA = "array<struct<path:string,json_type:string>>"


class Whole(int):
    """Stands for any number written without point or exponent."""


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


def json_shape(text: str | None) -> str | None:
    """Every path in a JSON text with its type, sorted, as JSON itself; null if the text isn't one JSON value.

    ``$`` is the whole value, ``.name`` a member, ``[]`` any item of an array.
    """
    try:
        value = json.loads(text, parse_int=lambda _: Whole(), parse_float=lambda _: 0.0, parse_constant=_not_json)
    except (TypeError, ValueError, RecursionError):
        return None
    found, open_values = set(), [("$", value)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            kind = "object"
            open_values += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            kind = "array"
            open_values += [(f"{path}[]", item) for item in value]
        else:
            kind = {str: "string", bool: "boolean", type(None): "null", Whole: "integer"}.get(type(value), "number")
        found.add((path, kind))
    return json.dumps([{"path": path, "json_type": kind} for path, kind in sorted(found)])


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        shape = batch.pop("body").map(json_shape)
        yield batch.assign(shape=shape, reason=shape.map(lambda s: "not one JSON value" if s is None else None))


def body_shapes(events: DataFrame) -> DataFrame:
    """``event_id, source, event_name``, the ``shape`` of the body (see ``json_shape``), or a ``reason`` why it has none."""
    ship_package(events.sparkSession)
    return events.select("event_id", "source", "event_name", "body").mapInPandas(_shapes, SHAPES_SCHEMA)


def schema_report(shapes: DataFrame) -> DataFrame:
    """One row per feed, path and JSON type: its events, the first and last of them, and the declared type.

    Bodies of a feed have few different shapes. Copies of an event are merged and events are counted
    by a digest of the shape, and each shape is taken apart once.
    """
    keyed = shapes.withColumn("key", F.md5("shape"))
    counts = (keyed.select("event_id", "source", "event_name", "key").dropDuplicates(["event_id"]).groupBy("source", "event_name", "key")
              .agg(F.count("*").alias("events"), F.min("event_id").alias("first_id"), F.max("event_id").alias("last_id")))
    fields = keyed.groupBy("key").agg(F.first("shape").alias("shape")).select("key", F.explode(F.from_json("shape", FIELDS_SCHEMA)).alias("field"))
    declared = F.create_map(*[F.lit(x) for _, path, kind in PR_FIELDS for x in (path, "integer" if kind == "bigint" else kind)])
    pull_requests = (F.col("source") == "github") & (F.col("event_name") == "example")
    return (counts.join(fields, "key").groupBy("source", "event_name", "field.path", "field.json_type")
            .agg(F.sum("events").alias("events"), F.min("first_id").alias("first_event_id"), F.max("last_id").alias("last_event_id"))
            .withColumn("declared", F.when(pull_requests, F.try_element_at(declared, F.col("path")))))
