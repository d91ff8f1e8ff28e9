"""Library-specific session settings, which apply to every job, stream and command.

Set them like any Spark config: ``spark.conf.set(MAX_LEVELS.name, 500_000)``, or with ``--conf``.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer or boolean session setting with the config key ``name``."""

    name: str
    default: int | bool

    def of(self, spark: SparkSession) -> int | bool:
        raw_value = spark.conf.get(self.name, None)
        return self.default if raw_value is None else json.loads(raw_value.lower())


# Limits on data collected into memory. Exceeding one raises an error; data is never truncated.
MAX_LEVELS = Setting("spark.tabwright.maxLevels", 100_000)
MAX_TERMS = Setting("spark.tabwright.maxTerms", 100_000)

# Whether quoted CSV fields may contain line breaks. Disable for files with unbalanced quotes.
CSV_MULTI_LINE = Setting("spark.tabwright.csv.multiLine", True)
