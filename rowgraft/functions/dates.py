"""Date parsing and arithmetic. Malformed input yields null; results are time zone independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading digits before a dash, as in 2017-03.
YEAR_PATTERN = r"\A[0-9]+-"
# Exactly YYYY-MM.
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
# Exactly YYYY-MM-DDThh:mm:ss, followed by a signed UTC offset of at most 18 hours.
OFFSET_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)\z"
)


def leading_year(text: Column) -> Column:
    """Extract the digits before the first dash as a string. The rest need not be a valid date."""
    return F.when(text.rlike(YEAR_PATTERN), F.substring_index(text, "-", 1))


def month_start(text: Column) -> Column:
    """Parse a strict ``YYYY-MM`` string to the first day of that month."""
    return F.when(text.rlike(MONTH_PATTERN), text).try_cast("date")


def format_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(date.cast("string"), 1, 7)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``, negative if ``end`` is an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def written_day(text: Column) -> Column:
    """Extract the local date from a string like ``2017-07-23T03:19:00+01:00``, ignoring offset."""
    return F.substring(_valid_offset_time_or_null(text), 1, 10).try_cast("date")


def utc_time(text: Column) -> Column:
    """Parse a string like ``2017-07-23T03:19:00+01:00`` to a ``timestamp_ntz`` in UTC."""
    valid_text = _valid_offset_time_or_null(text)
    sign = F.when(F.substring(valid_text, 20, 1) == "-", -1).otherwise(1)
    offset_minutes = F.substring(valid_text, 21, 2).cast("int") * 60 + F.substring(
        valid_text, 24, 2
    ).cast("int")
    local_time = F.substring(valid_text, 1, 19).try_cast("timestamp_ntz")
    return local_time - F.make_dt_interval(mins=sign * offset_minutes)


def shift_days(value: Column, days: float, sql_type: str = "date") -> Column:
    """Add ``days``, truncated to an integer, to a date or timestamp of type ``sql_type``."""
    if sql_type == "date":
        return F.date_add(value.cast(sql_type), int(days))
    return F.timestamp_add("DAY", F.lit(int(days)), value.cast(sql_type))


def to_epoch_micros(timestamp: Column, sql_type: str) -> Column:
    """Convert a timestamp of type ``sql_type`` to microseconds since the Unix epoch."""
    if sql_type == "timestamp":
        return F.unix_micros(timestamp.cast(sql_type))
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return ((timestamp.cast(sql_type) - epoch).cast("decimal(20, 6)") * 1_000_000).cast(
        "long"
    )


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down even when the dividend is negative."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def age_in_year_of(date: Column, birth_year: Column) -> Column:
    """Return the age a person reaches in the calendar year of ``date``."""
    return F.year(date) - birth_year


def _valid_offset_time_or_null(text: Column) -> Column:
    return F.when(text.rlike(OFFSET_TIME_PATTERN), text)
