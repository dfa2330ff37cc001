"""Scalar column expressions shared by every job.

All time helpers work on epoch seconds with integer arithmetic and date
functions, never on timestamps, so results do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Name prefixes that tell a comment from a submission (case-sensitive).
COMMENT_PREFIX = "t1_"
SUBMISSION_PREFIX = "t3_"

# Activity weights for the author-community rating: a comment counts 1,
# a submission 2, anything else 0.
COMMENT_WEIGHT = 1
SUBMISSION_WEIGHT = 2
OTHER_WEIGHT = 0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(t: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch second, also before 1970."""
    return (F.pmod(_col(t), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_day_number(t: str | Column) -> Column:
    """Days since 1970-01-01 (floor division), null when out of date range."""
    t = _col(t)
    days = F.try_subtract(t, F.pmod(t, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return days.try_cast("int")


def utc_date(t: str | Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(utc_day_number(t))


def utc_year(t: str | Column) -> Column:
    """UTC calendar year of an epoch second."""
    return F.year(utc_date(t))


def utc_month(t: str | Column) -> Column:
    """UTC year and month of an epoch second as text YYYY-MM."""
    d = utc_date(t)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def utc_weekday(t: str | Column) -> Column:
    """UTC day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(utc_date(t)) + F.lit(1)).cast("int")


def hour_window_start(t: str | Column) -> Column:
    """Epoch second rounded down to a multiple of one hour, null when out of range."""
    t = _col(t)
    return F.try_subtract(t, F.pmod(t, F.lit(SECONDS_PER_HOUR)))


def truncated_long(x: str | Column) -> Column:
    """Integer value of a number held as text, truncated toward zero.

    Accepts integer and decimal text ("1136073600.0", "7.9"); anything
    else, or a value out of range, gives null instead of an error. The
    decimals of a plain number are cut off as text, as a cast would round
    those beyond the eighteenth.
    """
    x = _col(x)
    number = x.try_cast("decimal(38,18)")
    whole = F.coalesce(F.substring_index(x, ".", 1).try_cast("bigint"), F.lit(0))
    plain = number.isNotNull() & x.contains(".") & ~F.lower(x).contains("e")
    return F.when(plain, whole).otherwise(number.try_cast("bigint"))


def post_kind(name: str | Column, other: str | None = None) -> Column:
    """'comment' for t1_ names, 'submission' for t3_ names, else `other`."""
    name = _col(name)
    return (
        F.when(name.startswith(COMMENT_PREFIX), F.lit("comment"))
        .when(name.startswith(SUBMISSION_PREFIX), F.lit("submission"))
        .otherwise(F.lit(other).cast("string"))
    )


def activity_weight(name: str | Column) -> Column:
    """Rating weight of a post: 1 per comment, 2 per submission, 0 otherwise.

    Uses startswith rather than LIKE, where '_' would be a wildcard.
    """
    name = _col(name)
    return (
        F.when(name.startswith(COMMENT_PREFIX), F.lit(COMMENT_WEIGHT))
        .when(name.startswith(SUBMISSION_PREFIX), F.lit(SUBMISSION_WEIGHT))
        .otherwise(F.lit(OTHER_WEIGHT))
        .cast("int")
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
