"""The readings contract as operators: checked narrowing, canonical order, validation.

Out-of-range values never wrap: they become null and their column joins ``violations``.
Validation then routes a row by its null columns, so one bad value rejects its reading
with a reason instead of failing the batch or vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    HEX_MASK_PATTERN,
    MAX_EPOCH_S,
    MAX_INTERVAL_S,
    MIN_EPOCH_S,
    checked_integer,
    epoch_to_utc,
    hex_to_uint64,
    seconds_to_duration,
    utc_month_of_epoch,
    utc_year_of_epoch,
)
from pvlake.schemas import INTEGER_RANGES, READING_COLUMNS, READINGS


class ContractError(ValueError):
    """A frame does not have the readings contract's columns and types."""


def _sorted_names(flags: dict[str, Column]) -> Column:
    """Ascending array of the names whose flag column is true."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(flag, F.lit(name)) for name, flag in sorted(flags.items())
    ])))


def _column_rules(renamed: DataFrame) -> tuple[dict[str, Column], dict[str, Column]]:
    """Per archive column: the range check on the raw value and the converted value.

    The converted value is non-null exactly when its check passes, so validity and the list
    of violations can be stated on the cheap raw checks alone.
    """
    end = F.col("period_end_time")
    dur = F.col("period_duration")
    hex_text = F.col("flags_hex")
    ok: dict[str, Column] = {
        "serial_number": F.col("serial_number").isNotNull(),
        "period_end_time": end.between(MIN_EPOCH_S, MAX_EPOCH_S),
        "period_duration": dur.between(-MAX_INTERVAL_S, MAX_INTERVAL_S),
        "flags": F.coalesce(hex_text.rlike(HEX_MASK_PATTERN), F.lit(False)),
    }
    typed: dict[str, Column] = {
        "serial_number": F.col("serial_number").cast("string"),
        "period_end_time": epoch_to_utc(end),
        "period_duration": seconds_to_duration(dur),
        "flags": hex_to_uint64(hex_text),
        "year": utc_year_of_epoch(end),
        "month": utc_month_of_epoch(end),
    }
    for name, (spark_type, lo, hi) in INTEGER_RANGES.items():
        ok[name] = F.col(name).between(lo, hi)
        typed[name] = checked_integer(name, lo, hi, spark_type)
    ok = {k: F.coalesce(v, F.lit(False)) for k, v in ok.items()}
    return ok, typed


def checked_cast(renamed: DataFrame) -> DataFrame:
    """Narrow renamed vendor fields to the archive types and list the violations.

    Adds ``violations``: names of columns whose input was null or out of range, or, for
    ``flags``, whose ``flags_hex`` text is malformed. ``year``/``month`` follow
    ``period_end_time`` and are not listed on their own. Also adds ``checks_passed``, true
    when there is no violation, stated on the raw values so that filtering on it stays cheap.
    """
    ok, typed = _column_rules(renamed)
    passed = F.lit(True)
    for flag in ok.values():
        passed = passed & flag
    checked = renamed.select(
        *[c for c in renamed.columns if c not in typed],
        *[expr.alias(name) for name, expr in typed.items()],
        _sorted_names({c: ~flag for c, flag in ok.items()}).alias("violations"),
        passed.alias("checks_passed"),
    )
    return checked


def canonical_projection(df: DataFrame) -> DataFrame:
    """Exactly the 16 archive columns, in contract order, with contract types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in READINGS.fields])


def require_readings_schema(df: DataFrame) -> None:
    """Raise ``ContractError`` unless ``df`` has exactly the 16 contract columns and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in READINGS.fields]
    if got != want:
        raise ContractError(f"readings schema mismatch: expected {want}, got {got}")


def null_reasons(df: DataFrame) -> Column:
    """Ascending names of the contract columns that are null in a row."""
    return _sorted_names({c: F.col(c).isNull() for c in READING_COLUMNS})


def validate_contract(readings: DataFrame) -> DataFrame:
    """Check rows against the contract: adds ``is_valid`` and ``reasons``.

    Fails at once (no job runs) when the column set, order or types differ. A row is valid
    when no column is null; uniqueness is the merge's business, not checked here.
    """
    require_readings_schema(readings)
    return readings.withColumn("reasons", null_reasons(readings)).withColumn(
        "is_valid", F.size("reasons") == 0
    ).select(*READING_COLUMNS, "is_valid", "reasons")
