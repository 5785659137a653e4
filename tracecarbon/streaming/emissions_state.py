"""Per-trip and per-person emissions kept current as trace uploads stream in.

Each micro-batch (through ``foreachBatch``):

1. matches its new rows to the declared trips and appends them to a points
   table partitioned by local date and batch id;
2. recomputes distance and CO2 for every trip that received a point, from
   all stored points of that trip (so a late fix takes its place in time
   order and earlier segments change), reading only the date partitions
   from the touched trips' first to their last date;
3. records the recomputed trips in a trip log, keyed by ``(ID, tripkey)``,
   and then the recomputed persons (from the current trip table) in a person
   log keyed by ``ID``.

Logs are partitioned by batch id and every write replaces exactly its own
batch's partitions, so a batch replayed after a restart rewrites the same
files.  The current table is the latest logged version of each key
(merge on read); a key whose latest version is a tombstone is absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracecarbon.operators import emissions, trajectory
from tracecarbon.streaming.ingest import matched_stream

TRIP_COLUMNS = ("ID", "tripkey", "Main_Mode_std", "trip_complexity", "trip_distance_km", "trip_co2_g")
PERSON_COLUMNS = ("ID", *emissions.PERSON_METRICS)
_VERSION = "_present boolean, _batch bigint"
TRIP_LOG_SCHEMA = (
    "ID string, tripkey string, Main_Mode_std string, trip_complexity string, "
    f"trip_distance_km double, trip_co2_g double, {_VERSION}"
)
PERSON_LOG_SCHEMA = "ID string, " + ", ".join(
    f"{c} {'bigint' if c == 'total_trips_week' else 'double'}" for c in emissions.PERSON_METRICS) + f", {_VERSION}"


@dataclass(frozen=True)
class EmissionsState:
    """Folders of one streaming emissions job."""

    root: str

    @property
    def points(self) -> str:
        return f"{self.root.rstrip('/')}/points"

    @property
    def trips(self) -> str:
        return f"{self.root.rstrip('/')}/trip_log"

    @property
    def persons(self) -> str:
        return f"{self.root.rstrip('/')}/person_log"


def _write_batch(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch that logged each key, tombstones removed.

    The window holds one key's logged versions (one per batch that touched
    it), never a large group.
    """
    newest = F.max("_batch").over(Window.partitionBy(*keys))
    kept = log.withColumn("_newest", newest).filter((F.col("_batch") == F.col("_newest")) & F.col("_present"))
    return kept.drop("_batch", "_present", "_newest")


def current_trip_emissions(spark: SparkSession, state: EmissionsState) -> DataFrame:
    """The current per-trip table: latest version of every ``(ID, tripkey)``."""
    return _latest(spark.read.schema(TRIP_LOG_SCHEMA).parquet(state.trips), ["ID", "tripkey"]).select(*TRIP_COLUMNS)


def current_person_emissions(spark: SparkSession, state: EmissionsState) -> DataFrame:
    """The current per-person table: latest version of every ``ID``."""
    return _latest(spark.read.schema(PERSON_LOG_SCHEMA).parquet(state.persons), ["ID"]).select(*PERSON_COLUMNS)


def _with_tombstones(rows: DataFrame, keys: DataFrame, key_cols: list[str], batch_id: int) -> DataFrame:
    present = rows.withColumn("_present", F.lit(True))
    missing = keys.join(rows.select(*key_cols).distinct(), key_cols, "left_anti")
    absent = missing.select(
        *[F.col(c) for c in key_cols],
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c not in key_cols],
        F.lit(False).alias("_present"),
    )
    return present.unionByName(absent).withColumn("_batch", F.lit(batch_id).cast("long"))


def process_batch(batch: DataFrame, batch_id: int, intervals: DataFrame, state: EmissionsState,
                  persons: bool = True) -> None:
    """Apply one micro-batch of raw trace rows to the emissions state."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    matched = matched_stream(batch, intervals).withColumns(
        {"_day": F.to_date("local_ts"), "_batch": F.lit(batch_id).cast("long")})
    _write_batch(matched, state.points, ("_day", "_batch"))

    # Without any valid fix so far there is no file to take the columns from.
    stored = spark.read.schema(matched.schema).parquet(state.points)
    touched = stored.filter(F.col("_batch") == batch_id).filter(F.col("tripkey").isNotNull()).select(
        "ID", "tripkey").distinct().checkpoint()
    # The touched trips' first and last date bound the partitions to read.
    first, last = intervals.join(
        touched, (intervals["ID"] == touched["ID"]) & (intervals["KEY"] == touched["tripkey"]), "left_semi"
    ).agg(F.min(F.to_date("start_ts")), F.max(F.to_date("end_ts"))).first()
    trip_points = stored.filter(F.col("_day").between(F.lit(first), F.lit(last)) & (F.col("_batch") <= batch_id)).join(
        touched, ["ID", "tripkey"], "left_semi").drop("_day", "_batch")
    trips = emissions.trip_emissions(emissions.segment_emissions(trajectory.point_predecessors(trip_points)))
    _write_batch(_with_tombstones(trips.select(*TRIP_COLUMNS), touched, ["ID", "tripkey"], batch_id),
                 state.trips, ("_batch",))

    if persons:
        ids = touched.select("ID").distinct()
        current = current_trip_emissions(spark, state).join(ids, "ID", "left_semi")
        people = emissions.person_emissions(current).select(*PERSON_COLUMNS)
        _write_batch(_with_tombstones(people, ids, ["ID"], batch_id), state.persons, ("_batch",))


def start_emissions_upsert(
    raw_stream: DataFrame,
    intervals: DataFrame,
    state: EmissionsState,
    checkpoint_path: str,
    persons: bool = True,
    trigger_available_now: bool = True,
) -> StreamingQuery:
    """Keep the trip (and person) emissions tables of ``state`` current.

    ``intervals`` should be a materialised table (read from a dataset or
    checkpointed): it is joined in every micro-batch.
    """
    writer = raw_stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, intervals, state, persons)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()
