"""File sources and sinks.

Readers load survey exports as text by header name (never inferring types,
which costs a full extra scan and turns clock times into timestamps) and
check the columns the pipeline needs.  Writers produce Snappy Parquet
datasets, read them back and verify their row counts, and export small
person-level results as single sorted Parquet or CSV files.

A stage publishes its dataset at a fixed path.  Each write adds a numbered
version below that path, and readers of the path get the newest one that was
written completely: a later write replaces an earlier one for all readers, and
a write that was stopped changes nothing.  Files of earlier versions stay on
disk until their owner deletes them; this library never deletes under a path
that it was given.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the trace table.  In a file they stand in any order, and names may have spaces for underscores.
TRACE_COLUMNS: tuple[str, ...] = (
    "LOCAL_DATETIME",
    "LATITUDE",
    "LONGITUDE",
    "SPEED",
    "VALID",
)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, with the missing names, when ``df`` lacks required columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns {missing}; has {df.columns}")
    return df


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row.

    Without a schema every column is read as text (no inference pass).  With
    a schema, ``enforceSchema=False`` makes Spark compare each file's header
    with the schema's names and fail on a mismatch instead of binding columns
    by position.  Values with line breaks need ``multi_line``, which keeps each
    file in one task; otherwise large files are split over many.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_survey_csv(
    spark: SparkSession, path: str | Sequence[str], required: Iterable[str] = (), multi_line: bool = True
) -> DataFrame:
    """Read a survey export (persons or trips) as text columns by header name.

    Free-text answers may hold line breaks; without any, ``multi_line=False``
    reads a large file in several tasks.
    """
    return require_columns(read_csv(spark, path, multi_line=multi_line), required, what=f"survey file {path}")


def trace_column_orders(spark: SparkSession, path: str | Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Header lines found in the trace files, each with the table columns it stands for.

    Raises ``ValueError`` when a file has no header, or one with a missing or
    an unknown column.  There are at most as many valid headers as orders of
    the columns, whatever the number of files.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", F.col("_metadata.file_path").alias("file"))
    names_columns = F.lower("value").rlike("latitude|longitude|datetime|local.time")
    headers = lines.groupBy("file").agg(F.min(F.when(names_columns, F.col("value"))).alias("header")).groupBy("header").agg(
        F.min("file").alias("file"))
    orders = {}
    for header, file in headers.limit(1000).collect():
        columns = tuple(c.strip(' "\ufeff\r').replace(" ", "_") for c in (header or "").split(","))
        if sorted(columns) != sorted(TRACE_COLUMNS):
            raise ValueError(f"trace file {file} must have the columns {TRACE_COLUMNS}, not {header!r}")
        orders[header] = columns
    return orders


def read_traces_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read many per-person trace CSVs as one table with a ``source_file`` column.

    ``path`` names files or folders, searched with their subfolders.  Every
    file must have exactly the :data:`TRACE_COLUMNS`, in any order; columns are
    bound by name.  The file path comes from the scan's ``_metadata`` column,
    captured before any shuffle, and is URL-decoded (a literal '+' is protected
    first so it does not become a space).
    """
    orders = trace_column_orders(spark, path)
    layouts = set(orders.values()) or {TRACE_COLUMNS}
    numbers = ("LATITUDE", "LONGITUDE", "SPEED")
    encoded = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
    source = [F.regexp_replace(F.url_decode(encoded), r"^file:", "").alias("source_file"),
              F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at")]
    reader = spark.read.option("recursiveFileLookup", True).option("escape", '"')
    if len(layouts) == 1:
        schema = ", ".join(f"{c} {'double' if c in numbers else 'string'}" for c in next(iter(layouts)))
        rows = reader.option("header", True).schema(schema).csv(path).select("*", *source)
    else:
        # Files differ in their column order: each row is read by place and takes the names of its file's header.
        places = [f"_{i}" for i in range(len(TRACE_COLUMNS))]
        plain = reader.schema(", ".join(f"{c} string" for c in places)).csv(path).select("*", *source)
        named = F.array(*(F.translate(F.trim(F.col(c)), " \ufeff", "_") for c in places))
        is_header = F.array_sort(named) == F.array(*(F.lit(c) for c in sorted(TRACE_COLUMNS)))
        headers = plain.filter(is_header).groupBy("source_file").agg(F.min(named).alias("_names"))
        value = F.map_from_arrays("_names", F.array(*places))
        rows = plain.filter(~F.coalesce(is_header, F.lit(False))).join(headers, "source_file").select(
            "source_file", "received_at", *(F.try_element_at(value, F.lit(c)).try_cast("double" if c in numbers else "string").alias(c)
                                            for c in TRACE_COLUMNS))
    return rows.select("source_file", *TRACE_COLUMNS, "received_at")


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a Parquet dataset written by an earlier stage."""
    return spark.read.parquet(*([path] if isinstance(path, str) else list(path)))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> int:
    """Write ``df`` to ``path`` as a Snappy Parquet dataset.

    By default the path must not exist yet (datasets are written into fresh
    folders, never over earlier ones).  Returns the number of rows written,
    counted with an observation during the write itself rather than by a
    second pass over the data.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the versions below ``path``, and whether each was written completely."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return {int(n[1:]): bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS")))
            for n in names if n[:1] == "v" and n[1:].isdigit()}


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version of the dataset at ``path``."""
    return f"{path.rstrip('/')}/v{max(_versions(spark, path.rstrip('/')), default=0) + 1:06d}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the dataset at ``path``, if there is one."""
    complete = [n for n, done in _versions(spark, path.rstrip("/")).items() if done]
    return f"{path.rstrip('/')}/v{max(complete):06d}" if complete else None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset that was last written to ``path``."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete dataset at {path}")
    return read_parquet(spark, folder)


def verify_write(spark: SparkSession, path: str, expected_rows: int) -> DataFrame:
    """Read a written dataset back, check its row count, and return it.

    Raises ``RuntimeError`` when the count read back differs from the count
    observed while writing.
    """
    back = read_parquet(spark, path)
    got = back.count()
    if got != expected_rows:
        raise RuntimeError(f"dataset {path} holds {got} rows, expected {expected_rows}")
    return back


def write_and_verify(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, read it back, check the count; return the read-back."""
    return verify_write(spark, path, write_parquet(df, path))


def _single_sorted(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # One task sorts and writes the file; its sort can spill to disk.
    return df.repartition(1).sortWithinPartitions(*order_by)


def export_single_parquet(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write ``df`` sorted by ``order_by`` as one Parquet part file.

    Meant for person-level results; large tables should use
    :func:`write_parquet`.
    """
    _single_sorted(df, order_by).write.mode("errorifexists").option("compression", "snappy").parquet(path)


def export_single_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write ``df`` sorted by ``order_by`` as a folder holding one CSV with a header.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` local wall-clock text.
    """
    (
        _single_sorted(df, order_by)
        .write.mode("errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and spill tables.

    Reads the session's checkpoint directory (``SparkContext`` setting, else
    the ``spark.checkpoint.dir`` configuration).  Raises when neither is set:
    on a cluster only the operator knows which folder every executor can see.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, never-used folder for one job run under the shared folder."""
    return f"{shared_work_dir(spark)}/tracecarbon/{job_name}-{uuid.uuid4().hex[:12]}"


#: Folders that this process made for its intermediate tables.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and read it back.

    Later work starts from the files, so it neither repeats the plan of ``df``
    nor depends on executors that may be lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard_table(table: DataFrame) -> None:
    """Delete the files of a table that :func:`written_table` returned and nothing reads any more."""
    path = _made.pop(table)
    folder = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
