"""Date parameters of a run.

Every job takes an explicit ``as_of`` day instead of reading the wall clock, so
that reruns and backfills give the same answer.  Bounds derived from it are
computed here once, in Python, and enter the plans as typed literals: Catalyst
folds them and pushes them into the Parquet scans.
"""

from __future__ import annotations

import datetime as _dt

# The day used when a caller does not name one: a fixed day keeps results
# reproducible.  Pass ``as_of=datetime.date.today()`` for a live run.
DEFAULT_AS_OF = _dt.date(2026, 3, 10)

# Day zero of the date arithmetic and the start of the empty-window placeholder.
EPOCH = _dt.date(1970, 1, 1)


def as_date(value) -> _dt.date:
    """Accept a ``date``, a ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def years_before(day, years: int) -> _dt.date:
    """The same month and day ``years`` earlier; Feb 29 becomes Feb 28."""
    day = as_date(day)
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def release_year_bounds(as_of, years: int = 4) -> tuple[_dt.date, _dt.date]:
    """Jan 1 of ``years`` years back and Dec 31 of last year, for ``as_of``."""
    y = as_date(as_of).year
    return _dt.date(y - years, 1, 1), _dt.date(y - 1, 12, 31)
