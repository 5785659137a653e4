"""Column-level building blocks (no DataFrame state, no actions)."""

from tracecarbon.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from tracecarbon.functions.modes import (
    DEFAULT_EMISSION_FACTORS,
    DEFAULT_MODE_CATEGORIES,
    emission_factor,
    mode_category,
)
from tracecarbon.functions.parsing import (
    decimal_or_null,
    id_from_path,
    is_true_flag,
    ntz_micros,
    ntz_seconds,
    point_decimal,
    strict_int,
    strict_timestamp,
    trim_ws,
    truncated_int_or_zero,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "DEFAULT_EMISSION_FACTORS",
    "DEFAULT_MODE_CATEGORIES",
    "decimal_or_null",
    "emission_factor",
    "grid_cell",
    "haversine_km",
    "id_from_path",
    "is_true_flag",
    "mode_category",
    "ntz_micros",
    "ntz_seconds",
    "point_decimal",
    "strict_int",
    "strict_timestamp",
    "trim_ws",
    "truncated_int_or_zero",
]
