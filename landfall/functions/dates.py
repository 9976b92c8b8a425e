"""Calendar expressions; all of them assume the session time zone is UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The run date of a check: a fixed date, or today when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def next_midnight(as_of: str | dt.date | None) -> Column:
    """Midnight starting the day after the run date; anything at or after it is future."""
    return F.date_add(as_of_date(as_of), 1).cast("timestamp")
