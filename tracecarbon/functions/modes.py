"""Transport-mode taxonomy and emission factors.

Both tables are plain dictionaries so callers can pass their own; they become
literal ``MapType`` columns, which keeps the lookup inside generated code
instead of a join or a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey mode codes and the emission category each one belongs to.
DEFAULT_MODE_CATEGORIES: dict[str, str] = {
    "PRIV_CAR_DRIVER": "Car",
    "PRIV_CAR_PASSENGER": "Car",
    "TAXI": "Car",
    "LIGHT_COMM_VEHICLE": "Car",
    "BUS": "Coach",
    "TRAMWAY": "Coach",
    "ON_DEMAND": "Minibus",
    "TWO_WHEELER": "Motorcycle",
    "TRAIN": "Train",
    "TRAIN_EXPRESS": "Train",
    "SUBWAY": "Train",
    "PLANE": "Plane contrail",
    "WALKING": "Zero emission",
    "BIKE": "Zero emission",
    "ELECT_BIKE": "Zero emission",
    "ELECT_SCOOTER": "Zero emission",
}

# Grams of CO2 per kilometre for each emission category (ADEME figures).
DEFAULT_EMISSION_FACTORS: dict[str, float] = {
    "Car": 194.0,
    "Coach": 127.0,
    "Minibus": 715.0,
    "Motorcycle": 118.0,
    "Train": 61.0,
    "Plane contrail": 285.0,
    "Zero emission": 0.0,
}

# Emission categories in reporting order.
CATEGORIES: tuple[str, ...] = tuple(DEFAULT_EMISSION_FACTORS)


def _literal_map(mapping: Mapping[str, object]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mode_category(
    c: Column | str, categories: Mapping[str, str] = DEFAULT_MODE_CATEGORIES
) -> Column:
    """Emission category of a raw mode code.

    Matching is exact and case-sensitive with no trimming; NULL and unknown
    codes (``OTHER``, ``bus``, ``BUS ``) give NULL.
    """
    return F.try_element_at(_literal_map(categories), _col(c))


def emission_factor(
    c: Column | str, factors: Mapping[str, float] = DEFAULT_EMISSION_FACTORS
) -> Column:
    """Grams of CO2 per km of a category; 0 for NULL or unknown categories."""
    as_double = {k: float(v) for k, v in factors.items()}
    return F.coalesce(F.try_element_at(_literal_map(as_double), _col(c)), F.lit(0.0))
