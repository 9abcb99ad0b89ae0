"""Parse compact timestamps (``yyyyMMddHHmmssSSS``) and derive day, hour and minute buckets.

Validation and conversion are separate steps. Most reports only need validation, and the
17 digits already sort chronologically, so min and max can be computed before conversion.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The last five of the 17 digits are the milliseconds within the minute.
MINUTE_BUCKET_DIVISOR = 10**5

BUCKET_WIDTHS = {"day": 8, "hour": 10, "minute": 12}
_BUCKET_FORMAT = "yyyyMMddHHmm"

_UP_TO_28TH = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])"
_29TH_OR_30TH = r"(?:0[13-9]|1[0-2])(?:29|30)"
_31ST = r"(?:0[13578]|1[02])31"
_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_DATE = (
    rf"(?!0000)(?:\d\d\d\d(?:{_UP_TO_28TH}|{_29TH_OR_30TH}|{_31ST})|{_LEAP_YEAR}0229)"
)
_TIME_OF_DAY = r"(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\d\d\d"


def is_valid_time(field: str) -> Column:
    """Check whether the field starts with a valid 17-digit timestamp; never null."""
    return F.expr(f"coalesce({field} RLIKE r'^{_DATE}{_TIME_OF_DAY}', false)")


def checked_digits(field: str) -> Column:
    """Cast an already validated compact timestamp to a 17-digit bigint."""
    return F.expr(f"try_cast(left({field}, 17) AS bigint)")


def time_digits(field: str) -> Column:
    """Parse a compact timestamp as a 17-digit bigint, returning null if it is invalid."""
    return F.when(is_valid_time(field), checked_digits(field))


def digits_to_timestamp(digits: str) -> Column:
    """Convert a column of 17-digit numbers to UTC timestamps."""
    year = f"{digits} DIV {10**13}"
    month, day, hour, minute = (
        f"{digits} DIV {10**exponent} % 100" for exponent in (11, 9, 7, 5)
    )
    month_start = (
        f"add_months(DATE'1970-01-01', int(({year} - 1970) * 12 + {month} - 1))"
    )
    return F.expr(
        f"""timestamp_millis((unix_date({month_start}) + {day} - 1) * {DAY_MS}
            + {hour} * {HOUR_MS} + {minute} * {MINUTE_MS} + {digits} % {MINUTE_BUCKET_DIVISOR})"""
    )


def with_timestamps(
    records: DataFrame, to_digits: Callable[[str], Column] = time_digits, **fields: str
) -> DataFrame:
    """Add one timestamp column per ``name=field`` pair, null where the field is invalid."""
    with_digits = records.withColumns(
        {name: to_digits(field) for name, field in fields.items()}
    )
    return with_digits.withColumns({name: digits_to_timestamp(name) for name in fields})


def filter_valid_timestamps(records: DataFrame, **fields: str) -> DataFrame:
    """Like :func:`with_timestamps`, but keep only the records in which all fields are valid."""
    valid = records.filter(reduce(and_, map(is_valid_time, fields.values())))
    return with_timestamps(valid, checked_digits, **fields)


def bucket(field: str, grain: str) -> Column:
    """Truncate a compact timestamp or finer-grained label to a day, hour or minute bucket."""
    return F.expr(f"left({field}, {BUCKET_WIDTHS[grain]})")


def time_bucket(timestamp: str, grain: str) -> Column:
    """Format a timestamp as a day, hour or minute bucket label."""
    return F.date_format(timestamp, _BUCKET_FORMAT[: BUCKET_WIDTHS[grain]])


def day_number(label: str) -> Column:
    """Convert a bucket label to days since the Unix epoch, for computing date differences."""
    return F.expr(f"unix_date(to_date(left({label}, 8), 'yyyyMMdd'))")


def hour_number(label: str) -> Column:
    """Convert an hour bucket label to hours since the Unix epoch."""
    return day_number(label) * 24 + F.expr(f"int(substr({label}, 9, 2))")


def millis_between(start: str, end: str) -> Column:
    """Return the signed difference ``end - start`` of two timestamp columns in milliseconds."""
    return F.expr(f"unix_millis({end}) - unix_millis({start})")


def time_slot(timestamp: str, width_ms: int) -> Column:
    """Return the index of the tumbling window of ``width_ms`` that contains the timestamp."""
    return F.expr(f"floor(unix_millis({timestamp}) / {width_ms})")
