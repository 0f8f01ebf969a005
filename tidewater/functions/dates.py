"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_date(c: Column | str, pattern: str = "yyyy-M-d", out: str = "yyyy-MM-dd") -> Column:
    """Parse loosely padded dates such as ``2018-2-5`` and print them zero-padded.

    Impossible dates (``2019-2-30``) and unparsable text give null instead of
    rolling into the next month.
    """
    return F.date_format(F.try_to_date(_col(c), pattern), out)


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _col(c), epoch)


def epoch_millis_to_date(c: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(c) / F.lit(86_400_000)).cast("int"))
