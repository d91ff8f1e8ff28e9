"""Deterministic date expressions. None uses the current time, so reruns are reproducible."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, try_to_date, when

_ISO_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse the entire string as a date (``yyyy-MM-dd`` by default), returning null if invalid."""
    if date_format is not None:
        return try_to_date(text, date_format)
    return when(text.rlike(_ISO_DAY_PATTERN), text.try_cast("date"))


def days_since(day: Column, as_of: datetime.date | str) -> Column:
    """Return the number of days from a date or timestamp to ``as_of``; negative for later dates."""
    return datediff(lit(str(as_of)).cast("date"), day.cast("date"))
