"""Date and ``timestamp_ntz`` helpers that are independent of the session time zone and locale."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    to_date,
    trunc,
    try_element_at,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_names() -> Column:
    """Return the twelve English month names as an array column."""
    return array(*map(lit, MONTH_NAMES))


def month_name(moment: Column | str) -> Column:
    """Return the full English month name."""
    return try_element_at(month_names(), month(moment))


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(moment), "month")


def floor_to_minutes(moment: Column | str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` past the hour.

    Avoids ``date_trunc``, which converts through the session time zone, where some hours fall in DST gaps.
    """
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"{minutes} minutes do not divide an hour")
    minute = F.minute(moment)
    since_midnight = make_dt_interval(
        hours=hour(moment), mins=minute - minute % minutes
    )
    return to_date(moment).cast("timestamp_ntz") + since_midnight


def hour_label(moment: Column | str) -> Column:
    """Format the date and hour as a partition value, such as ``2025-02-27T22``."""
    return concat_ws("T", to_date(moment), lpad(hour(moment), 2, "0"))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal. Plain ``lit`` would interpret it in the local time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def resolve_run_timestamp(
    run_ts: datetime | None, existing_df: DataFrame, column: str, is_replay: bool
) -> Column:
    """Return the timestamp for this run's rows. It must be later than all in ``existing_df``, so they are the latest.

    Jobs never read the system clock, which keeps reruns deterministic. Only a replay may omit ``run_ts``, in which
    case it defaults to one second after the latest existing row.
    """
    (latest_ts,) = existing_df.agg(F.max(column)).first()
    if run_ts is None and not is_replay:
        raise ValueError("a live run needs run_ts")
    run_ts = run_ts or (latest_ts or datetime(1970, 1, 1)) + timedelta(seconds=1)
    if latest_ts is not None and run_ts <= latest_ts:
        raise ValueError(
            f"run_ts must be later than the stored rows, which reach {latest_ts}"
        )
    return timestamp_ntz_literal(run_ts)
