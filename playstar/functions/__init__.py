"""Column-level functions: epoch conversion, calendar fields and typed JSON values."""

from playstar.functions.timeparts import (
    calendar_fields,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    iso_week,
    timestamp_text_ms,
    weekday_sunday_zero,
)
from playstar.functions.values import json_number_as, typed_json_value

__all__ = [
    "calendar_fields",
    "epoch_ms_to_date",
    "epoch_ms_to_timestamp",
    "iso_week",
    "json_number_as",
    "timestamp_text_ms",
    "typed_json_value",
    "weekday_sunday_zero",
]
