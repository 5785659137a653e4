"""Learn a trip's main-mode category from its GPS trace alone.

Features are aggregates of the trip's own matched points (count, duration,
distance, speeds implied by segments and reported by the device), computed
with one distributed aggregation; the model is a Spark MLlib random forest,
trained and applied on the cluster.  Declared attributes (modes, times,
zones, keys, person data) never enter the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.functions.parsing import seconds_between

from tracecarbon.functions.geo import haversine_km
from tracecarbon.operators.trajectory import trip_predecessors

FEATURES: tuple[str, ...] = (
    "f_points", "f_minutes", "f_km", "f_kmh", "f_seg_kmh_p50", "f_seg_kmh_p90", "f_seg_kmh_max",
    "f_dev_mean", "f_dev_p50", "f_dev_p90", "f_dev_max", "f_slow_share", "f_straightness",
)


def trip_gps_features(matched: DataFrame) -> DataFrame:
    """One feature row per matched ``(ID, tripkey)`` from its points only."""
    p = trip_predecessors(matched, extra_cols=("speed",))
    secs = seconds_between(F.col("prev_local_ts"), F.col("local_ts"))
    seg_kmh = F.when(secs > 0, F.col("distance_km") / (secs / 3600.0))
    dev = F.when(~F.isnan("speed"), F.col("speed"))
    start = F.min(F.struct("local_ts", "lat", "lon"))
    end = F.max(F.struct("local_ts", "lat", "lon"))
    g = p.groupBy("ID", "tripkey").agg(
        F.count(F.lit(1)).cast("double").alias("f_points"),
        (seconds_between(F.min("local_ts"), F.max("local_ts")) / 60.0).alias("f_minutes"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("f_km"),
        F.percentile_approx(seg_kmh, [0.5, 0.9], 1000).alias("_seg_q"),
        F.max(seg_kmh).alias("f_seg_kmh_max"),
        F.avg(dev).alias("f_dev_mean"),
        F.percentile_approx(dev, [0.5, 0.9], 1000).alias("_dev_q"),
        F.max(dev).alias("f_dev_max"),
        F.avg(F.when(dev.isNotNull(), (dev < 8).cast("double"))).alias("f_slow_share"),
        start.alias("_s"), end.alias("_e"),
    )
    crow = haversine_km("_s.lat", "_s.lon", "_e.lat", "_e.lon")
    out = g.select(
        "ID", "tripkey", "f_points", "f_minutes", "f_km",
        F.coalesce(F.try_divide(F.col("f_km"), F.col("f_minutes") / 60.0), F.lit(0.0)).alias("f_kmh"),
        F.col("_seg_q")[0].alias("f_seg_kmh_p50"), F.col("_seg_q")[1].alias("f_seg_kmh_p90"),
        "f_seg_kmh_max", "f_dev_mean",
        F.col("_dev_q")[0].alias("f_dev_p50"), F.col("_dev_q")[1].alias("f_dev_p90"), "f_dev_max",
        "f_slow_share",
        F.coalesce(F.try_divide(crow, F.col("f_km")), F.lit(0.0)).alias("f_straightness"),
    )
    return out.fillna(0.0, subset=list(FEATURES))


def labelled_trips(trip_totals: DataFrame) -> DataFrame:
    """Trips with exactly one non-NULL main-mode category, as ``label``."""
    return trip_totals.filter(F.col("Main_Mode_std").isNotNull()).groupBy("ID", "tripkey").agg(
        F.countDistinct("Main_Mode_std").alias("_k"), F.min("Main_Mode_std").alias("label")
    ).filter(F.col("_k") == 1).drop("_k")


def is_test_person() -> F.Column:
    """Held-out persons: IDs ending in the digit 0 or 1."""
    return F.col("ID").rlike("[01]$")


def mode_from_gps(matched: DataFrame, trip_totals: DataFrame, num_trees: int = 60,
                  max_depth: int = 8, seed: int = 7) -> DataFrame:
    """Train on persons outside the test set, predict held-out trips.

    Returns ``ID, tripkey, actual, predicted`` for every test trip.
    """
    # One row per trip; training and prediction read it many times.
    data = labelled_trips(trip_totals).join(trip_gps_features(matched), ["ID", "tripkey"]).checkpoint()
    train = data.filter(~is_test_person())
    test = data.filter(is_test_person())
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(labelCol="_y", featuresCol="_features", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, predictionCol="_pred",
                                    probabilityCol="_prob", rawPredictionCol="_raw")
    fitted_index = indexer.fit(train)
    back = IndexToString(inputCol="_pred", outputCol="predicted", labels=fitted_index.labels)
    model = MLPipeline(stages=[fitted_index, assembler, forest, back]).fit(train)
    scored = model.transform(test)
    return scored.select("ID", "tripkey", F.col("label").alias("actual"), "predicted")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Test trips per (actual, predicted) category, with the share of the
    actual category's trips that each prediction takes."""
    g = scored.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n_trips"))
    return g.select("actual", "predicted", "n_trips",
                    (F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy("actual"))).alias("share_of_actual"))
