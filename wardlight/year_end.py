"""Date-dependent reports, evaluated as of the last year-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.dates import YEAR_END_CLOSE
from wardlight.ingest import refresh
from wardlight.plans import reports
from wardlight.sources.folders import PathLike


def report_patients(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the patient report with recency as of year-end close, so it is reproducible."""
    return reports.report_patients(spark, warehouse_dir, as_of=YEAR_END_CLOSE)


def publish_reports(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Create session-scoped report views as of year-end close and return their control totals."""
    return reports.publish_reports(spark, warehouse_dir, as_of=YEAR_END_CLOSE)


def refresh_and_report(spark: SparkSession, source: PathLike) -> DataFrame:
    """Run a trial load, create session-scoped year-end report views and return the scorecard."""
    return refresh.refresh_and_report(spark, source, as_of=YEAR_END_CLOSE)
