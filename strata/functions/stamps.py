"""Run timestamps.

A job takes its processing time once, as ``run_ts``, and stamps every row and
every version boundary with that one literal. ``current_timestamp()`` would be
re-read by each action and by retried tasks, so versions would not line up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default processing time of a run, in UTC.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

#: Change stamp used when nothing has been loaded yet.
SENTINEL_TS = dt.datetime(1800, 1, 1, 0, 0, 0)


def to_datetime(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Accept a datetime, a date or ISO text; None means now (UTC, whole seconds)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_literal(value: dt.datetime | dt.date | str | None) -> Column:
    """A TIMESTAMP literal in the session zone (UTC for these jobs)."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def load_timestamp(df: DataFrame, run_ts=DEFAULT_RUN_TS, column: str = "last_updated") -> DataFrame:
    """Add the run's processing time as the change column, same on every row."""
    return df.withColumn(column, ts_literal(run_ts))
