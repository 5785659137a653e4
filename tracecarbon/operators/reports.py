"""Population, group and top-k reports over the final and trip tables.

All reports are aggregates with partial (map-side) aggregation; shares are
computed with a window over the already aggregated groups, which hold one
row per category and never grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def population_summary(result: DataFrame) -> DataFrame:
    """Persons, mean and total weekly CO2 over all rows, zero emitters included."""
    return result.agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.avg("co2_kg_per_week").alias("avg_co2_kg_week"),
        F.sum("co2_kg_per_week").alias("total_co2_kg_population_week"),
    )


def emissions_by(result: DataFrame, by: Sequence[str | Column], order: bool = False) -> DataFrame:
    """Mean weekly CO2 and person count per group (NULL is a group)."""
    out = result.groupBy(*by).agg(
        F.avg("co2_kg_per_week").alias("avg_co2_kg_week"),
        F.count(F.lit(1)).alias("person_count"),
    )
    return out.orderBy(*by) if order else out


def emissions_by_car_ownership(result: DataFrame) -> DataFrame:
    """Mean weekly CO2 and person count per household car count, ascending."""
    return emissions_by(result, ["NB_CAR"], order=True)


def emissions_by_sex(result: DataFrame) -> DataFrame:
    """Mean weekly CO2 and person count per exact SEX answer."""
    return emissions_by(result, ["SEX"])


def emissions_by_age_band(result: DataFrame, width: int = 10) -> DataFrame:
    """Mean weekly CO2 and distance per age band ``width * floor(AGE / width)``."""
    band = F.when(F.col("AGE") >= 0, (F.floor(F.col("AGE") / width) * width).cast("int"))
    return result.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("person_count"),
        F.avg("co2_kg_per_week").alias("avg_co2_kg_week"),
        F.avg("total_distance_km_week").alias("avg_distance_km_week"),
    )


def emissions_by_household_size(result: DataFrame) -> DataFrame:
    """Persons, mean weekly CO2 and mean trips per household size."""
    return result.groupBy("NBPERS_HOUSE").agg(
        F.count(F.lit(1)).alias("person_count"),
        F.avg("co2_kg_per_week").alias("avg_co2_kg_week"),
        F.avg("total_trips_week").alias("avg_trips_week"),
    )


def emissions_by_occupation(result: DataFrame) -> DataFrame:
    """Persons, mean weekly CO2 and mean weekly distance per exact OCCUPATION answer."""
    return result.groupBy("OCCUPATION").agg(
        F.count(F.lit(1)).alias("person_count"),
        F.avg("co2_kg_per_week").alias("avg_co2_kg_week"),
        F.avg("total_distance_km_week").alias("avg_distance_km_week"),
    )


def emissions_by_licence_and_pass(result: DataFrame) -> DataFrame:
    """Persons, mean weekly CO2 and mean g/km per licence x transit-pass pair."""
    return result.groupBy("DRIVING_LICENCE", "NAVIGO_SUB").agg(
        F.count(F.lit(1)).alias("person_count"),
        F.avg("co2_kg_per_week").alias("avg_co2_kg_week"),
        F.avg("co2_g_per_km").alias("avg_co2_g_per_km"),
    )


def weighted_population_emissions(result: DataFrame) -> DataFrame:
    """Survey-weighted totals over persons with a positive weight."""
    used = result.filter(F.col("WEIGHT_INDIV") > 0)
    w = F.col("WEIGHT_INDIV")
    return used.agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.sum(w).alias("sum_weight"),
        F.sum(w * F.col("co2_kg_per_week")).alias("weighted_total_co2_kg_week"),
        F.try_divide(F.sum(w * F.col("co2_kg_per_week")), F.sum(w)).alias("weighted_avg_co2_kg_week"),
        F.sum(w * F.col("total_distance_km_week")).alias("weighted_total_distance_km_week"),
    )


def top_k(df: DataFrame, order: Sequence[Column], columns: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    Planned as a distributed top-k (``TakeOrderedAndProject``); the ranking
    window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def preview(df: DataFrame, columns: Sequence[str], n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows of ``columns`` in a stated order (a distributed top-n)."""
    return df.orderBy(*order_by).select(*columns).limit(n)


def top_emitters(result: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest weekly emitters (ties by ID) with demographics.

    Repeated person rows tie on ID; the remaining columns order them so the
    result is deterministic.
    """
    return top_k(
        result,
        [F.col("co2_kg_per_week").desc(), F.col("ID").asc(), F.col("AGE").asc_nulls_first(),
         F.col("SEX").asc_nulls_first(), F.col("NB_CAR").asc_nulls_first()],
        ["ID", "AGE", "SEX", "NB_CAR", "co2_kg_per_week"],
        k,
    )


def _share(total: str) -> Column:
    return F.try_divide(F.col(total), F.sum(total).over(Window.partitionBy()))


def emissions_by_mode_category(trip_totals: DataFrame) -> DataFrame:
    """Trips, distance and CO2 per main-mode category with shares of the total."""
    g = trip_totals.groupBy("Main_Mode_std").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_distance_km").alias("total_distance_km"),
        F.sum("trip_co2_g").alias("total_co2_g"),
    )
    return g.select("*", _share("total_distance_km").alias("share_distance"),
                    _share("total_co2_g").alias("share_co2"))


def emissions_by_trip_complexity(trip_totals: DataFrame) -> DataFrame:
    """Trips, distance, CO2, mean distance and g/km of single- vs multi-mode trips."""
    g = trip_totals.groupBy("trip_complexity").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_distance_km").alias("total_distance_km"),
        F.sum("trip_co2_g").alias("total_co2_g"),
    )
    return g.select(
        "*",
        F.try_divide(F.col("total_distance_km"), F.col("n_trips")).alias("avg_trip_distance_km"),
        F.try_divide(F.col("total_co2_g"), F.col("total_distance_km")).alias("co2_g_per_km"),
    )


# Share columns of :func:`person_mode_mix` and the category each one sums.
MODE_MIX_COLUMNS: dict[str, str | None] = {
    "share_car": "Car",
    "share_coach": "Coach",
    "share_minibus": "Minibus",
    "share_motorcycle": "Motorcycle",
    "share_train": "Train",
    "share_plane": "Plane contrail",
    "share_zero": "Zero emission",
    "share_unknown": None,
}


def person_mode_mix(trip_totals: DataFrame) -> DataFrame:
    """Per person, the share of GPS distance in each main-mode category."""
    km = F.col("trip_distance_km")
    sums = {
        name: F.sum(F.when(F.col("Main_Mode_std").isNull() if cat is None
                           else F.col("Main_Mode_std") == cat, km).otherwise(0.0))
        for name, cat in MODE_MIX_COLUMNS.items()
    }
    agg = trip_totals.groupBy("ID").agg(F.sum(km).alias("total_km"),
                                         *[v.alias(f"_{k}") for k, v in sums.items()])
    return agg.select(
        "ID", "total_km",
        *[F.coalesce(F.try_divide(F.col(f"_{k}"), F.col("total_km")), F.lit(0.0)).alias(k)
          for k in MODE_MIX_COLUMNS],
    )


# Lower bounds (km) of the trip-distance bands, lower bound included.
DISTANCE_BANDS_KM: tuple[int, ...] = (0, 1, 2, 5, 10, 20, 50, 100)


def trip_distance_histogram(trip_totals: DataFrame) -> DataFrame:
    """Trips, distance and CO2 per trip-distance band."""
    km = F.col("trip_distance_km")
    band = F.lit(DISTANCE_BANDS_KM[0])
    for b in DISTANCE_BANDS_KM[1:]:
        band = F.when(km >= b, F.lit(b)).otherwise(band)
    return trip_totals.groupBy(band.cast("int").alias("band_lower_km")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_distance_km").alias("total_distance_km"),
        F.sum("trip_co2_g").alias("total_co2_g"),
    )


def daily_person_emissions(segments: DataFrame) -> DataFrame:
    """Segments, trips, distance and CO2 per person and calendar day."""
    return segments.groupBy("ID", F.to_date("local_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.countDistinct("tripkey").alias("n_trips"),
        F.sum("distance_km").alias("distance_km"),
        F.sum("co2_g").alias("co2_g"),
    )


def hourly_distance_profile(segments: DataFrame) -> DataFrame:
    """Segments, persons, distance and CO2 per hour of day and category."""
    return segments.groupBy(F.hour("local_ts").alias("hour"), "Main_Mode_std").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.countDistinct("ID").alias("n_persons"),
        F.sum("distance_km").alias("distance_km"),
        F.sum("co2_g").alias("co2_g"),
    )


def car_dependency_by_car_ownership(trips_std: DataFrame, people_clean: DataFrame) -> DataFrame:
    """Share of categorised declared trips made by car, per household car count.

    Each trip takes every distinct NB_CAR of its person, so conflicting
    person rows count the trip in each of their groups.
    """
    owners = people_clean.select(F.col("ID").alias("_p_id"), "NB_CAR").distinct()
    t = trips_std.filter(F.col("Main_Mode_std").isNotNull()).select("ID", "Main_Mode_std")
    joined = t.join(owners, t["ID"] == owners["_p_id"], "inner")
    g = joined.groupBy("NB_CAR").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("Main_Mode_std") == "Car").alias("n_car_trips"),
    )
    return g.select("NB_CAR", "n_trips", "n_car_trips",
                    F.try_divide(F.col("n_car_trips"), F.col("n_trips")).alias("car_share"))



def unmatched_policy_difference(dropped: DataFrame, pooled: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per person, distance and mean trip length with unmatched points dropped
    versus chained, and whether CO2 agrees (it must: unmatched points cost 0).

    Repeated person rows are identical, so one row per ID is taken from each.
    """
    def one_per_id(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(F.col("ID").alias(f"_id_{suffix}")).agg(
            F.max("total_distance_km_week").alias(f"distance_km_{suffix}"),
            F.max("avg_trip_distance_km").alias(f"avg_trip_km_{suffix}"),
            F.max("total_co2_g_week").alias(f"_co2_{suffix}"),
        )

    d, p = one_per_id(dropped, "drop"), one_per_id(pooled, "pooled")
    j = d.join(p, d["_id_drop"] == p["_id_pooled"], "inner")
    a, b = F.col("_co2_drop"), F.col("_co2_pooled")
    equal = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return j.select(
        F.col("_id_drop").alias("ID"), "distance_km_drop", "distance_km_pooled",
        F.greatest(F.lit(0.0), F.col("distance_km_pooled") - F.col("distance_km_drop")).alias("extra_km"),
        "avg_trip_km_drop", "avg_trip_km_pooled", equal.alias("co2_equal"),
    )
