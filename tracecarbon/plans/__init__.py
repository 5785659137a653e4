"""End-to-end jobs and named queries built from the operators."""

from tracecarbon.plans.jobs import JobPaths, run_emissions_job
from tracecarbon.plans.pipeline import Pipeline, emissions_from_matched

__all__ = ["JobPaths", "Pipeline", "emissions_from_matched", "run_emissions_job"]
