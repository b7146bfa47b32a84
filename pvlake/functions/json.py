"""Typed decoding of landed snapshot payloads.

A payload is first read as ``map<string,string>`` with ``from_json``: null unless the
payload is one JSON object; keys are the device ids and envelope keys as written, values
are each member's JSON text. Each device's text is then decoded once with a fixed schema
(``DEVICE_SCHEMA``). Spark's JSON reader is strict for ``bigint`` fields: text (``"12"``),
fractions (``1.5``) and numbers beyond bigint become null, field by field, without failing
the rest of the device. Fields whose JSON type must be checked exactly (text fields and the
numeric flags) are decoded as ``variant`` and read through ``schema_of_variant``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvlake.schemas import FLAGS_TYPE, LAST_READING_FIELDS, UINT64_MAX

# lastReading fields decoded as variants: their JSON type is checked before use.
_VARIANT_READING_FIELDS = ("flags", "flags_hex")

CHANNEL_SCHEMA = (
    "struct<chanEid bigint, created bigint, "
    "wattHours struct<today bigint, yesterday bigint, week bigint>, "
    "lastReading struct<"
    + ", ".join(f"`{f}` {'variant' if f in _VARIANT_READING_FIELDS else 'bigint'}"
                for f in LAST_READING_FIELDS)
    + ">>"
)
DEVICE_SCHEMA = (
    "devName variant, sn variant, active boolean, modGone boolean, "
    f"channels array<{CHANNEL_SCHEMA}>"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object_map(payload: Column | str) -> Column:
    """``map<string,string>`` of a payload's top-level members; null unless it is an object.

    Spark's reader stops after the first complete value, so the text is read as the first of two
    elements of an array. The second holds the text's own hash: only when it is there as well, and nothing
    else, was the whole text one value. Single quotes are an error.

    Members that are objects come as JSON text, strings as their content. Where some string begins like an
    object, which is rare, strings come as JSON text too, so that the two can be told apart.
    """
    p = _col(payload)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    seal = F.xxhash64(p).cast("string")
    sealed = F.concat(F.lit("["), p, F.lit(',{"seal":"'), seal, F.lit('"}]'))
    read = F.from_json(sealed, "array<map<string,string>>", strict)
    first = F.transform(F.array(read), lambda r: F.when((F.size(r) == 2) & (F.get(r, F.lit(1))["seal"] == seal), F.get(r, F.lit(0))))
    typed = F.from_json(p, "map<string,variant>", strict)
    whole = F.get(first, F.lit(0))
    exact = F.map_zip_with(whole, typed, lambda _, text, v: F.when(F.schema_of_variant(v) == "STRING", F.to_json(v)).otherwise(text))
    return F.when(p.rlike(r':\s*"(\{|\\u007[bB])'), exact).otherwise(whole)


def decode_device(text: Column | str) -> Column:
    """A device's JSON text decoded with ``DEVICE_SCHEMA``."""
    return F.from_json(_col(text), DEVICE_SCHEMA)


def decode_channels_singly(text: Column | str) -> Column:
    """A device's ``channels`` with every element decoded on its own; null unless an array.

    Spark drops a whole array of structs if one element is not an object. Here such an element
    has null fields and the others keep their values.
    """
    elements = F.from_json(_col(text), "channels array<string>")["channels"]
    return F.transform(elements, lambda e: F.from_json(e, CHANNEL_SCHEMA))


def json_text_is_object(text: Column | str) -> Column:
    """True when a member's JSON text is an object (it starts with ``{``)."""
    return F.coalesce(_col(text).startswith("{"), F.lit(False))


def json_top_level_integer(payload: Column | str, name: str) -> Column:
    """Top-level member ``name`` of a JSON object when it is an integer that fits a bigint."""
    return F.from_json(_col(payload), f"struct<`{name}`: bigint>")[name]


def variant_text(v: Column | str) -> Column:
    """The string in variant ``v`` when it holds a JSON string, kept exactly; else null."""
    v = _col(v)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_uint64(v: Column | str) -> Column:
    """decimal(20,0) when variant ``v`` holds a JSON integer in ``0 .. 2^64-1``; else null."""
    v = _col(v)
    t = F.schema_of_variant(v)
    value = F.try_variant_get(v, "$", "decimal(20,0)")
    is_integer = (t == "BIGINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(is_integer & value.between(0, F.lit(Decimal(UINT64_MAX))), value).otherwise(
        F.lit(None).cast(FLAGS_TYPE))
