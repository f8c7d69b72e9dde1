"""Column expressions for cleaning symbols and parsing landed text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Patterns are anchored, because a value is accepted only when
it has the expected shape from its first to its last character, and they spell
digits as ``[0-9]`` so that non-ASCII digits never pass.  They end in ``\\z``,
since ``$`` would also match before a final line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters removed from symbols and exported text.
BLANKS = " \t"

# Month/day/four-digit-year with one or two digits for month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Month/four-digit-year of a reported period.
PERIOD_PATTERN = r"^([0-9]{1,2})/[0-9]{4}\z"
# An amount per share on a calendar page.
AMOUNT_PATTERN = r"^[$]-?[0-9]+([.][0-9]+)?\z"
# ISO calendar day as written by the price feed.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.trim(_col(c), F.lit(BLANKS))


def normalize_quote(c) -> Column:
    """A ticker as the tables key it: blanks stripped, upper case."""
    return F.upper(strip_blanks(c))


def _common_era(day: Column) -> Column:
    """Keep days of year 1 or later; year 0000 parses but names no real day."""
    return F.when(F.year(day) >= 1, day)


def us_date(c) -> Column:
    """Parse ``M/d/yyyy`` text into a DATE; null unless it is a real day."""
    c = _col(c)
    return _common_era(F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy")))


def period_month(c) -> Column:
    """Month (1-12) of ``M/yyyy`` period text, else null."""
    c = _col(c)
    month = F.regexp_extract(c, PERIOD_PATTERN, 1)
    ok = c.rlike(PERIOD_PATTERN)
    m = F.when(ok, month.cast("int"))
    return F.when((m >= 1) & (m <= 12), m)


def period_start(c) -> Column:
    """First day of the month of ``M/yyyy`` period text, else null."""
    c = _col(c)
    return _common_era(F.when(period_month(c).isNotNull(), F.try_to_date(F.concat(F.lit("1/"), c), "d/M/yyyy")))


def dollar_amount(c) -> Column:
    """The number of text such as ``$1.23`` or ``$-0.4``; null for anything else."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), F.substring(c, F.lit(2), F.length(c)).cast("double"))


def quarter_of_month(month: Column) -> Column:
    """Calendar quarter (1-4) of a month number."""
    return (F.floor((month - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("int")


def iso_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` text into a DATE; null unless it is a real day."""
    c = _col(c)
    return _common_era(F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")))


def finite_decimal(c) -> Column:
    """Parse plain decimal text into a DOUBLE; null for anything else.

    Words such as ``null``, ``NaN`` or ``Infinity`` and padded text are
    refused, as are values that overflow to infinity.
    """
    c = _col(c)
    x = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def usable_close(c) -> Column:
    """True when a stored close is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)
