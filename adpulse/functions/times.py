"""Dates and times that the log stores as text without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def real_date(text: Column) -> Column:
    """The date written ``YYYY-MM-DD``, NULL for anything else."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def second_number(text: Column) -> Column:
    """Seconds since 1970 of ``YYYY-MM-DD HH:MM:SS`` with days of 24 hours, NULL for anything else."""
    written = text.rlike(r"^.{10} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    hours, minutes, seconds = (F.substring(text, start, 2).try_cast("long") for start in (12, 15, 18))
    days = F.unix_date(real_date(F.substring(text, 1, 10))).cast("long")
    return F.when(written, ((days * 24 + hours) * 60 + minutes) * 60 + seconds)
