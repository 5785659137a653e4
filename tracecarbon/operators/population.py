"""From tracked persons to everyone surveyed: calibrated weights and estimated emissions."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.functions.modes import DEFAULT_EMISSION_FACTORS, emission_factor
from tracecarbon.functions.parsing import is_true_flag
from tracecarbon.operators.cleaning import drop_placeholder_trips, normalize_individuals, normalize_trips
from tracecarbon.operators.mode_model import is_test_person
from tracecarbon.operators.trips import standardize_modes

TRAITS = ("SEX", "age_band", "NB_CAR")


def rake(weights: np.ndarray, traits: list[np.ndarray], targets: list[np.ndarray], rounds: int = 100) -> np.ndarray:
    """Scale group weights until the sums over every trait's values meet their targets.

    ``traits`` holds each group's value number per trait.  A round fits one
    trait after the other; it ends early once a round changes nothing.
    """
    for _ in range(rounds):
        before = weights
        for values, target in zip(traits, targets):
            sums = np.bincount(values, weights, len(target))
            weights = weights * (target / np.where(sums > 0, sums, 1))[values]
        if np.array_equal(before, weights):
            break
    return weights


def calibrated_person_weights(people_raw: DataFrame, rounds: int = 100) -> DataFrame:
    """Weights of tracked persons whose totals by sex, age band and cars match everyone surveyed.

    Returns ``ID, base_weight, calibrated_weight`` per distinct tracked row.
    Persons without an ID or a positive weight are left out.  Weights are
    fitted on the totals per combination of traits; only those come to the
    driver, and their number does not grow with the persons.
    """
    carrier = is_true_flag("GPS_RECORD").alias("carrier")
    band = F.when(F.col("AGE") >= 0, (F.floor(F.col("AGE") / 10) * 10).cast("int")).alias("age_band")
    people = (
        normalize_individuals(people_raw.filter("ID IS NOT NULL").distinct())
        .select("ID", "SEX", band, "NB_CAR", F.col("WEIGHT_INDIV").alias("base_weight"), carrier).filter("base_weight > 0"))
    groups = people.groupBy(*TRAITS).agg(
        F.sum("base_weight").alias("everyone"), F.coalesce(F.sum(F.when(F.col("carrier"), F.col("base_weight"))), F.lit(0.0)).alias("tracked")).collect()
    carried = [g for g in groups if g["tracked"] > 0]
    total = sum(g["everyone"] for g in groups)
    numbers, targets = [], []
    for trait in TRAITS:
        values = {v: i for i, v in enumerate(dict.fromkeys(g[trait] for g in carried))}
        sums = np.zeros(len(values))
        for g in groups:
            if g[trait] in values:
                sums[values[g[trait]]] += g["everyone"]
        numbers.append(np.array([values[g[trait]] for g in carried], np.int64))
        targets.append(sums * (total / sums.sum()) if len(sums) else sums)
    tracked = np.array([g["tracked"] for g in carried], float)
    factors = rake(tracked, numbers, targets, rounds) / tracked if len(tracked) else tracked
    schema = "_SEX string, _age_band int, _NB_CAR int, factor double"
    table = people.sparkSession.createDataFrame([(*(g[t] for t in TRAITS), float(f)) for g, f in zip(carried, factors)], schema)
    same = F.lit(True)
    for trait in TRAITS:
        same = same & F.col(trait).eqNullSafe(F.col(f"_{trait}"))
    return people.filter("carrier").join(F.broadcast(table), same).select(
        "ID", "base_weight", (F.col("base_weight") * F.col("factor")).alias("calibrated_weight"))


def survey_features(people_raw: DataFrame, trips_raw: DataFrame) -> DataFrame:
    """One row per person ID with survey answers and declared travel; nothing from the traces.

    Repeated rows of a person count once; of differing answers the largest counts.
    """
    people = normalize_individuals(people_raw.filter("ID IS NOT NULL")).groupBy("ID").agg(
        *(F.max(c).cast("double").alias(c) for c in ("AGE", "NB_CAR", "NBPERS_HOUSE")),
        *(F.coalesce(F.max(c), F.lit("Unknown")).alias(c) for c in ("SEX", "DRIVING_LICENCE", "NAVIGO_SUB", "OCCUPATION")))
    trips = standardize_modes(normalize_trips(drop_placeholder_trips(trips_raw).dropDuplicates()))
    minutes = F.least(F.greatest("Duration", F.lit(0)), F.lit(24 * 60)).cast("double")
    travel = trips.groupBy("ID").agg(
        F.count(F.lit(1)).cast("double").alias("n_trips"), F.count_distinct("ID_Trip_Days").cast("double").alias("n_days"),
        F.sum(minutes * emission_factor("Main_Mode_std")).alias("priced_minutes"),
        *(F.sum(F.when(F.col("Main_Mode_std") == c, minutes).otherwise(0.0)).alias(f"minutes_{i}") for i, c in enumerate(DEFAULT_EMISSION_FACTORS)))
    return people.join(travel, "ID", "left").fillna(0.0, [c for c in travel.columns if c != "ID"])


def emissions_for_untracked_persons(people_raw: DataFrame, trips_raw: DataFrame, observed: DataFrame, trees: int = 60, seed: int = 7) -> DataFrame:
    """Weekly CO2 of everyone surveyed, observed where possible and always estimated from survey answers.

    ``observed`` has ``ID, co2_kg_per_week`` of the persons with a usable
    trace.  A forest learns the logarithm of their CO2, so that a few heavy
    emitters do not pull all estimates up.  Persons whose ID ends in 0 or 1 are
    never learned from.  Without anyone to learn from, estimates are NULL.
    """
    known = observed.groupBy("ID").agg(F.max("co2_kg_per_week").alias("observed_co2_kg_week"))
    rows = survey_features(people_raw, trips_raw).join(known, "ID", "left").checkpoint()
    learn = rows.filter(F.col("observed_co2_kg_week").isNotNull() & ~is_test_person()).withColumn("_y", F.log1p("observed_co2_kg_week"))
    seen = F.col("observed_co2_kg_week").isNotNull().alias("observed")
    if learn.isEmpty():
        return rows.select("ID", seen, "observed_co2_kg_week", F.lit(None).cast("double").alias("estimated_co2_kg_week"))
    numbers = [c for c, t in rows.dtypes if t == "double" and c != "observed_co2_kg_week"]
    words = [c for c, t in rows.dtypes if t == "string" and c != "ID"]
    given = learn.agg(*(F.count(c).alias(c) for c in numbers)).first()
    numbers = [c for c in numbers if given[c]]  # an answer that nobody gives has no middle to fill in
    model = MLPipeline(stages=[
        Imputer(strategy="median", inputCols=numbers, outputCols=[f"_{c}" for c in numbers]),
        StringIndexer(inputCols=words, outputCols=[f"_{c}" for c in words], handleInvalid="keep"),
        # As plain numbers: a tree takes no category with more values than there are persons to learn from.
        SQLTransformer(statement="SELECT *, " + ", ".join(f"_{c} + 0 AS _{c}_number" for c in words) + " FROM __THIS__"),
        VectorAssembler(inputCols=[*(f"_{c}" for c in numbers), *(f"_{c}_number" for c in words)], outputCol="_features"),
        RandomForestRegressor(labelCol="_y", featuresCol="_features", predictionCol="_log", numTrees=trees, maxDepth=6, minInstancesPerNode=3, seed=seed),
    ]).fit(learn)
    return model.transform(rows).select("ID", seen, "observed_co2_kg_week", F.greatest(F.expm1("_log"), F.lit(0.0)).alias("estimated_co2_kg_week"))
