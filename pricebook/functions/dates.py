"""Date extraction from file names and arrival timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def name_digits(path: Column) -> Column:
    """Extract the first eight consecutive ASCII digits of the file name, or null. Directory names are ignored."""
    return F.regexp_substr(F.substring_index(path, "/", -1), F.lit("[0-9]{8}"))


def digits_to_date(digits: Column) -> Column:
    """Parse eight digits as yyyyMMdd, returning null unless they form a valid date in years 1 to 9999."""
    year = digits.substr(1, 4)
    month = digits.substr(5, 2)
    day = digits.substr(7, 2)
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def date_literal(day: date) -> Column:
    """Build a date literal from an ISO string to avoid time zone and Julian calendar conversions."""
    return F.lit(day.isoformat()).cast("date")
