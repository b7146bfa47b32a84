"""Column expressions shared by every pvlake job. All are built-in Spark expressions."""

from pvlake.functions.columns import (
    checked_integer,
    epoch_to_utc,
    hex_to_uint64,
    interval_to_micros,
    micros_to_interval,
    month_floor,
    poll_time_from_name,
    scan_set_name,
    seconds_to_duration,
    utc_date_of_epoch,
    utc_month_of_epoch,
    utc_year_of_epoch,
)
from pvlake.functions.json import (
    DEVICE_SCHEMA,
    decode_device,
    json_object_map,
    json_text_is_object,
    json_top_level_integer,
    variant_text,
    variant_uint64,
)

__all__ = [
    "checked_integer", "epoch_to_utc", "hex_to_uint64", "interval_to_micros",
    "micros_to_interval", "month_floor", "poll_time_from_name", "scan_set_name",
    "seconds_to_duration", "utc_date_of_epoch", "utc_month_of_epoch", "utc_year_of_epoch",
    "DEVICE_SCHEMA", "decode_device", "json_object_map", "json_text_is_object",
    "json_top_level_integer", "variant_text", "variant_uint64",
]
