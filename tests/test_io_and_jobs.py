"""File sources and sinks, the written job, and physical plan properties."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tracecarbon.operators.points import trace_points
from tracecarbon.plans import queries
from tracecarbon.plans.__main__ import run_stage
from tracecarbon.plans.jobs import DATASETS, JobPaths, run_emissions_job
from tracecarbon.sources import files
from tracecarbon.sources.tables import SurveyInputs


def write_trace_csvs(folder: str, files_rows: dict[str, list[str]], header: str) -> None:
    for name, rows in files_rows.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(header + "\n" + "\n".join(rows) + "\n")


def test_trace_csvs_round_trip(spark, scratch):
    # Trace files made up for the test, one with a malformed time.
    header = "LOCAL_DATETIME,LATITUDE,LONGITUDE,SPEED,VALID"
    write_trace_csvs(scratch, {
        "10_1.csv": ["2025-09-01 08:00:00,48.1,2.1,3.5,SPS", "2025-09-01 08:00:05,48.2,2.2,,DGPS"],
        "a b.csv": ["bad,48.1,2.1,1,SPS"],
        "c+d.csv": ["2025-09-01 09:00:00,0,0,0,SPS"],
    }, header)
    raw = files.read_traces_csv(spark, f"{scratch}/*.csv")
    pts = trace_points(raw)
    got = sorted(((r["ID"], r["local_ts"] is not None, r["speed"]) for r in pts.collect()), key=str)
    assert got == sorted([("10_1", True, None), ("10_1", True, 3.5), ("a b", False, 1.0), ("c+d", True, 0.0)], key=str)


def test_trace_columns_are_bound_by_name(spark, scratch):
    # Trace files made up for the test, each with its own order of columns.
    write_trace_csvs(scratch, {"10_1.csv": ["2025-09-01 08:00:00,48.1,2.1,3.5,SPS"], "10_2.csv": []}, "LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,VALID")
    one_order = files.read_traces_csv(spark, scratch).collect()
    write_trace_csvs(scratch, {"10_3.csv": ["SPS,,2.2,48.2,2025-09-01 08:00:05", "DGPS,NaN,2.3,48.3,bad"]}, "VALID,SPEED,LONGITUDE,LATITUDE,LOCAL DATETIME")
    write_trace_csvs(scratch, {"10_4.csv": ['"2025-09-01 08:00:09",4,2.4,48.4,SPS']}, '"LOCAL DATETIME",SPEED,LONGITUDE,LATITUDE,VALID')
    both = files.read_traces_csv(spark, scratch).collect()
    strip = lambda rows: sorted((os.path.basename(r["source_file"]), str(r["LOCAL_DATETIME"]), r["LATITUDE"], r["LONGITUDE"], str(r["SPEED"]), r["VALID"]) for r in rows)
    first = ("10_1.csv", "2025-09-01 08:00:00", 48.1, 2.1, "3.5", "SPS")
    assert strip(one_order) == [first]
    assert strip(both) == [first, ("10_3.csv", "2025-09-01 08:00:05", 48.2, 2.2, "None", "SPS"), ("10_3.csv", "bad", 48.3, 2.3, "nan", "DGPS"),
                           ("10_4.csv", "2025-09-01 08:00:09", 48.4, 2.4, "4.0", "SPS")]


@pytest.mark.parametrize("header", ["LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED", "LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,VALID,ALTITUDE",
                                    "LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,QUALITY", "2025-09-01 08:00:00,48.1,2.1,1,SPS"])
def test_trace_csv_with_other_columns_fails(spark, scratch, header):
    write_trace_csvs(scratch, {"10_1.csv": ["2025-09-01 08:00:00,48.1,2.1,1,SPS"]}, "LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,VALID")
    write_trace_csvs(scratch, {"10_9.csv": ["2025-09-01 08:00:00,48.1,2.1,1,SPS"]}, header)
    with pytest.raises(ValueError, match="10_9"):
        files.read_traces_csv(spark, scratch)


def test_survey_csv_reads_text_and_checks_columns(spark, scratch):
    path = os.path.join(scratch, "people.csv")
    with open(path, "w") as fh:
        fh.write('ID,GPS_RECORD,AGE,NOTES\n10_1,True,031,"multi\nline, note"\n10_2,,n/a,\n')
    df = files.read_survey_csv(spark, path, required=["ID", "GPS_RECORD"])
    assert dict(df.dtypes) == {"ID": "string", "GPS_RECORD": "string", "AGE": "string", "NOTES": "string"}
    assert df.count() == 2
    with pytest.raises(ValueError):
        files.read_survey_csv(spark, path, required=["NB_CAR"])


def test_write_verify_and_single_file_exports(spark, scratch):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("string").alias("ID"), F.col("id").alias("n"))
    back = files.write_and_verify(spark, df, f"{scratch}/ds")
    assert back.count() == 1000
    with pytest.raises(RuntimeError):
        files.verify_write(spark, f"{scratch}/ds", 999)
    files.export_single_parquet(df, f"{scratch}/p", ["ID"])
    files.export_single_csv(df, f"{scratch}/c", ["ID"])
    assert len(glob.glob(f"{scratch}/p/*.parquet")) == 1
    csvs = glob.glob(f"{scratch}/c/*.csv")
    assert len(csvs) == 1
    with open(csvs[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "ID,n" and [ln.split(",")[0] for ln in lines[1:]] == sorted(str(i) for i in range(1000))
    ids = [r["ID"] for r in spark.read.parquet(f"{scratch}/p").collect()]
    assert ids == sorted(ids)


def test_rerun_replaces_datasets_at_fixed_paths(spark, scratch, sf0001):
    inputs = SurveyInputs.from_folder(spark, sf0001)
    rows = lambda name: sorted(map(str, files.read_current(spark, JobPaths(scratch).dataset(name)).collect()))
    run_emissions_job(spark, inputs, scratch)
    assert files.read_current(spark, f"{scratch}/gps_with_trip").columns == [
        "ID", "tripkey", "local_ts", "lat", "lon", "speed", "valid", "trip_complexity", "Main_Mode_std"]
    first = {name: rows(name) for name in DATASETS}
    # Starting at a later stage, or from the beginning, gives the same datasets again.
    run_emissions_job(spark, inputs, scratch, start="trips_complexity")
    assert {name: rows(name) for name in DATASETS} == first
    assert files.current_version(spark, f"{scratch}/trips_std").endswith("v000001")
    assert files.current_version(spark, f"{scratch}/gps_with_trip").endswith("v000002")
    # Other inputs replace what readers see; a write that was stopped does not.
    few = SurveyInputs(inputs.people.limit(0), inputs.trips, inputs.points)
    run_emissions_job(spark, few, scratch, last="trips_clean")
    assert rows("trips_clean") == rows("individuals_clean") == []
    run_emissions_job(spark, inputs, scratch)
    os.makedirs(f"{files.next_version(spark, f'{scratch}/trips_clean')}/_temporary")
    assert {name: rows(name) for name in DATASETS} == first
    with pytest.raises(FileNotFoundError):
        files.read_current(spark, f"{scratch}/nothing")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_or_cartesian_operators(spark, sf001):
    pl = queries._pipeline(spark, sf001)
    for df in (pl.individuals_with_co2, pl.individuals_with_co2_pooled, pl.point_predecessors):
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, bad


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan_text(queries.valid_gps_points(spark, sf001).select("ID", "lat"))
    assert "PushedFilters: [IsNotNull(source_file), IsNotNull(LATITUDE)" in text.replace("\n", " ") or \
        "IsNotNull(LATITUDE)" in text
    read_schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "received_at" not in read_schema and "VALID" not in read_schema


def test_job_from_csv_exports(spark, scratch):
    from tracecarbon.sources import inputs_from_csv

    # Survey and trace files made up for the test.
    os.makedirs(f"{scratch}/gps")
    with open(f"{scratch}/people.csv", "w") as fh:
        fh.write("ID,GPS_RECORD,AGE,SEX,NB_CAR,NBPERS_HOUSE,WEIGHT_INDIV,DRIVING_LICENCE,NAVIGO_SUB\n"
                 "10_1,True,30,Female,1,2,100.5,Yes,No\n10_2,False,40,Male,0,1,80,No,Yes\n")
    with open(f"{scratch}/trips.csv", "w") as fh:
        fh.write("ID,KEY,ID_Trip_Days,Main_Mode,Mode_1,Mode_2,Mode_3,Mode_4,Mode_5,Date_O,Time_O,Date_D,Time_D,"
                 "Duration,Weight_Day\n"
                 "10_1,K1,1,PRIV_CAR_DRIVER,PRIV_CAR_DRIVER,,,,,2024-01-01,08:00:00,2024-01-01,08:10:00,10,1.5\n")
    write_trace_csvs(f"{scratch}/gps", {"10_1.csv": ["2024-01-01 08:00:00,0,0,1,SPS", "2024-01-01 08:05:00,0,0.01,1,SPS"]},
                     "LOCAL_DATETIME,LATITUDE,LONGITUDE,SPEED,VALID")
    inputs = inputs_from_csv(spark, f"{scratch}/people.csv", f"{scratch}/trips.csv", f"{scratch}/gps/*.csv")
    rows = run_emissions_job(spark, inputs, f"{scratch}/out")["individuals_with_co2"].collect()
    assert [r["ID"] for r in rows] == ["10_1"]
    assert rows[0]["total_co2_g_week"] == pytest.approx(1.111949266 * 194, rel=1e-6)
    assert len(glob.glob(f"{scratch}/out/individuals_with_co2_csv/*/*.csv")) == 1
    # The same stages, each started by its command line.
    at = lambda name: f"{scratch}/stages/{name}"
    run_stage(["clean-people", f"{scratch}/people.csv", at("people")])
    run_stage(["clean-trips", f"{scratch}/trips.csv", at("people"), at("trips")])
    run_stage(["standardize-modes", at("trips"), at("modes")])
    run_stage(["classify-trips", at("modes"), at("labelled")])
    run_stage(["match-points", f"{scratch}/gps", at("labelled"), at("matched")])
    assert run_stage(["emissions", at("matched"), at("people"), at("co2"), at("co2_csv")]).collect() == rows
    assert len(glob.glob(f"{at('co2')}/*/*.parquet")) == len(glob.glob(f"{at('co2_csv')}/*/*.csv")) == 1


def test_traces_are_scanned_once(spark, sf0001):
    for query in (queries.trip_emissions, queries.trip_speed_profile, queries.implausible_speed_segments):
        df = query(spark, sf0001)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("LATITUDE:double") == 1, query.__name__


def test_replaced_tables_are_deleted(spark):
    old = files.written_table(spark.range(5).toDF("n"), "old")
    new = files.written_table(old.selectExpr("n + 1 AS n"), "new")
    (path,) = {os.path.dirname(f.removeprefix("file:")) for f in old.inputFiles()}
    files.discard_table(old)
    assert not os.path.exists(path) and new.count() == 5
    with pytest.raises(KeyError):
        files.discard_table(spark.range(1))
