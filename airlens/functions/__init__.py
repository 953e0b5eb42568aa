"""Column builders: scalar expressions that stay inside Spark's generated code."""

from airlens.functions.columns import (
    CET_ZONE,
    DAY_MS,
    EARTH_RADIUS_KM,
    HOUR_MS,
    city_from_label,
    coordinate_item,
    decimal_text_to_float,
    epoch_ntz,
    epoch_seconds,
    haversine_km,
    hour_bit,
    in_request_window,
    integer_id,
    local_ntz,
    local_text,
    nan_to_null,
    utc_text,
    window_bounds_ms,
)

__all__ = [
    "CET_ZONE", "DAY_MS", "EARTH_RADIUS_KM", "HOUR_MS", "city_from_label", "coordinate_item",
    "decimal_text_to_float", "epoch_ntz", "epoch_seconds", "haversine_km", "hour_bit",
    "in_request_window", "integer_id", "local_ntz", "local_text", "nan_to_null", "utc_text", "window_bounds_ms",
]
