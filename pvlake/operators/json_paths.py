"""Every field of the gateways' JSON at any depth, with its types: how the format changes over time."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.json import json_object_map

_DIGITS = frozenset("0123456789")
_FOUND = "source string, path string, json_type string, snapshots long, first_poll_ts long, last_poll_ts long"


class _Members(list):
    """The members of an object as they were written, repeated names included."""


class _Number(str):
    """The type of a number; its value is not kept."""


def _number(text: str) -> _Number:
    value = Decimal(text)
    return _Number("integer" if value == value.to_integral_value() else "fraction")


def paths_of(payload: str) -> set[tuple[str, str]]:
    """(path, type) of every value below the top of a JSON object.

    Names are joined by dots, and ``[]`` stands for the elements of an array. A top-level name made of digits is
    a device id and becomes ``*``.
    """
    top = json.loads(payload, object_pairs_hook=_Members, parse_int=lambda _: _Number("integer"), parse_float=_number, strict=False)
    found: set[tuple[str, str]] = set()
    left = [("*" if name and _DIGITS.issuperset(name) else name, value) for name, value in top]
    while left:
        path, value = left.pop()
        if isinstance(value, _Members):
            kind = "object"
            left += [(f"{path}.{name}", member) for name, member in value]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[]", element) for element in value]
        elif isinstance(value, _Number):
            kind = str(value)
        else:
            kind = {str: "string", bool: "boolean"}.get(type(value), "null")
        found.add((path, kind))
    return found


def schema_drift(scan: DataFrame) -> DataFrame:
    """Each path and type with the number of snapshots and gateways that have it and when it was seen first and last.

    Nothing needs to be known of the fields beforehand. Payloads that are no JSON objects are left out.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str, str], list] = {}
            for source, poll, payload in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for path, kind in paths_of(payload):
                    entry = seen.setdefault((source, path, kind), [0, None, None])
                    entry[0] += 1
                    if poll is not None:
                        entry[1] = poll if entry[1] is None else min(entry[1], poll)
                        entry[2] = poll if entry[2] is None else max(entry[2], poll)
            yield pa.RecordBatch.from_pylist([
                dict(zip(("source", "path", "json_type", "snapshots", "first_poll_ts", "last_poll_ts"), (*key, *entry)))
                for key, entry in seen.items()], schema)

    schema = pa.schema([(c, pa.string()) for c in ("source", "path", "json_type")]
                       + [(c, pa.int64()) for c in ("snapshots", "first_poll_ts", "last_poll_ts")])
    objects = scan.where(json_object_map("payload").isNotNull()).select("source", "poll_ts", "payload")
    times = [F.min("first_poll_ts").alias("first_poll_ts"), F.max("last_poll_ts").alias("last_poll_ts")]
    per_gateway = objects.mapInArrow(collect, _FOUND).groupBy("path", "json_type", "source").agg(
        F.sum("snapshots").alias("snapshots"), *times)
    return per_gateway.groupBy("path", "json_type").agg(
        F.sum("snapshots").alias("snapshots"), F.count(F.lit(1)).alias("gateways"), *times)
