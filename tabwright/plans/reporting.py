"""Logging and persistence of job reports."""

from __future__ import annotations

import json
import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tabwright.sources.files import REPORT_FILE, Location

logger = logging.getLogger("tabwright")


class JobResult(NamedTuple):
    """A job's output table and its JSON-serialisable report."""

    table: DataFrame
    report: dict[str, Any]


def finalize_job(
    job_name: str, table: DataFrame, report: dict[str, Any], report_dir: str | None
) -> JobResult:
    """Log the report, write it to ``report_dir`` if given, and return the job result."""
    logger.info("%s: %s", job_name, json.dumps(report))
    if report_dir is not None:
        Location(table.sparkSession, f"{report_dir}/{REPORT_FILE}").write_json(report)
    return JobResult(table, report)
