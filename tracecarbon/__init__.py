"""tracecarbon: travel-survey and GPS-trace analytics on Spark.

The package turns a travel survey (persons and declared trips) and raw GPS
trace files into distance and CO2 per trip, person and population group, with
data-quality reports, streaming variants and Parquet / CSV export.  Every
operator is a function from DataFrames to a DataFrame (or a Column), so the
work is planned by Catalyst and runs on whatever cluster the caller's
SparkSession points at.

Sub-packages:

* ``functions``  Column expressions: strict parsing, haversine, mode categories.
* ``sources``    Readers and writers for survey files, trace files and datasets.
* ``operators``  DataFrame operators: cleaning, matching, trajectories,
                 emissions, reports, data quality, places, mode learning.
* ``plans``      End-to-end jobs and the named queries built from operators.
* ``streaming``  Structured Streaming jobs over arriving trace uploads.
"""

__version__ = "0.1.0"
