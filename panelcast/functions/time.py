"""Time parsing and calendar keys as native column expressions.

Everything here stays inside Catalyst (no Python UDF), so it is evaluated in
whole-stage generated code and never depends on the session time zone: event
times are wall-clock times without a zone (``timestamp_ntz``) and all calendar
keys are ``date`` values or text labels derived from them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted text forms of a report time.
# US form: M/d/yyyy h:mm:ss a, month, day and hour with one or two digits.
US_FORM = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (0?[1-9]|1[0-2]):([0-5]\d):([0-5]\d) ([AaPp][Mm])$"
# ISO-like form: yyyy-MM-dd HH:mm:ss.
ISO_FORM = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"

# The first Monday on or after 1970-01-01; weekly windows are aligned to it.
EPOCH_MONDAY = "1970-01-05"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of time and category text.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


# Text patterns of the two accepted report time forms, and the marker that pins
# the text to a zero offset so parsing never consults the session time zone.
US_PATTERN = "M/d/yyyy h:mm:ss a"
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
_ZERO_OFFSET = " +0000"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def _wall_clock(s: Column, pattern: str) -> Column:
    instant = F.try_to_timestamp(F.concat(s, F.lit(_ZERO_OFFSET)), F.lit(pattern + " Z"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def parse_report_time(c: Column | str) -> Column:
    """Parse report text into ``timestamp_ntz``; anything not in an accepted form gives null.

    Accepted, after removing surrounding white space: ``M/d/yyyy h:mm:ss a``
    (month, day and hour of one or two digits, e.g. ``6/15/2016 11:31:00 PM``) and
    ``yyyy-MM-dd HH:mm:ss``. Impossible dates such as ``2019-02-30`` give null,
    never an error. The text is parsed as a zero-offset instant and turned back
    into a wall-clock time from its epoch seconds, so the session time zone (and
    its daylight-saving gaps) never changes the result. The expression is kept
    small on purpose: a plan repeats it in filters and projections and compiles
    each copy.
    """
    s = strip_space(c)
    # The forms pick the one pattern that can match, so the formatter
    # (which signals a failed parse internally by an exception) only runs on
    # text of the right shape.
    return (F.when(s.rlike(ISO_FORM), _wall_clock(s, ISO_PATTERN))
            .when(s.rlike(US_FORM), _wall_clock(s, US_PATTERN)))


def monday_of(c: Column | str) -> Column:
    """The Monday on or before a date or timestamp, as a ``date``."""
    return F.trunc(F.to_date(_col(c)), "week")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a ``date``."""
    return F.trunc(F.to_date(_col(c)), "month")


def year_start(c: Column | str) -> Column:
    """First day of the year of a date or timestamp, as a ``date``."""
    return F.trunc(F.to_date(_col(c)), "year")


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def calendar_year_week_label(c: Column | str) -> Column:
    """Calendar year, '-', two-digit ISO week number (e.g. 2016-01-01 -> '2016-53').

    This mixes the calendar year with the ISO week, so the first days of January
    can carry week 52 or 53 and sort after December, and the last days of
    December can carry week 01. It is kept for reproducing reports keyed that way.
    Built with ``concat`` so a null date gives a null label.
    """
    d = F.to_date(_col(c))
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), _two_digits(F.weekofyear(d)))


def iso_week_label(c: Column | str) -> Column:
    """ISO week-based year, '-', two-digit ISO week (e.g. 2016-01-01 -> '2015-53')."""
    d = F.to_date(_col(c))
    return F.concat(
        F.lpad(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), 4, "0"),
        F.lit("-"),
        _two_digits(F.weekofyear(d)),
    )


def month_label(c: Column | str) -> Column:
    """Two-digit month of year ('01'..'12') with no year, pooling a month across years."""
    return F.date_format(F.to_date(_col(c)), "MM")


def add_weeks(d: Column | str, n: Column | int) -> Column:
    """``d`` plus ``7 * n`` days."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.date_add(_col(d), (n_col * 7).cast("int"))


def weeks_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole weeks from ``earlier`` to ``later`` (both dates)."""
    return F.floor(F.datediff(_col(later), _col(earlier)) / 7).cast("int")
