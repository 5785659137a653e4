"""Readers and writers for survey files, trace files and stage datasets."""

from tracecarbon.sources.files import (
    TRACE_COLUMNS,
    export_single_csv,
    export_single_parquet,
    read_csv,
    read_current,
    read_parquet,
    read_survey_csv,
    read_traces_csv,
    require_columns,
    shared_work_dir,
    verify_write,
    write_parquet,
    written_table,
)
from tracecarbon.sources.tables import SurveyInputs, inputs_from_csv

__all__ = [
    "TRACE_COLUMNS",
    "SurveyInputs",
    "export_single_csv",
    "inputs_from_csv",
    "export_single_parquet",
    "read_csv",
    "read_current",
    "read_parquet",
    "read_survey_csv",
    "read_traces_csv",
    "require_columns",
    "shared_work_dir",
    "verify_write",
    "write_parquet",
    "written_table",
]
