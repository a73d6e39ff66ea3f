"""Time expressions.

Bar times are exchange wall-clock text without a zone and become ``TIMESTAMP_NTZ``.
Capture and record times are instants (``TIMESTAMP``); their UTC calendar fields are
computed from the epoch, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.text import strip_quotes

BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    seconds = (F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds)


def new_york_time(instant: Column) -> Column:
    """The exchange's wall-clock time of an instant, as bar times are written."""
    return F.convert_timezone(F.lit("UTC"), F.lit("America/New_York"), utc_wall_clock(instant))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def utc_format(instant: Column, pattern: str) -> Column:
    """Format the UTC wall clock of an instant, truncated to the second."""
    return F.date_format(utc_wall_clock(instant), pattern)


def parse_bar_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, else NULL.

    Surrounding double quotes are removed first.  Bare dates, other separators,
    fractions and zones give NULL, and no daylight-saving shift is applied.
    """
    s = strip_quotes(text)
    return F.when(s.rlike(BAR_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar date, else NULL."""
    s = strip_quotes(text)
    return F.when(s.rlike(DAY_PATTERN), s.try_cast("date"))


def bucket_start(ts: Column, interval: str) -> Column:
    """Start of the epoch-aligned bucket of ``interval`` (e.g. '5 minutes') holding ``ts``."""
    return F.window(ts, interval).start
