"""UTC arithmetic on epoch timestamps, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

DAY_S = 86_400
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# The first and the last millisecond of the years 1 to 9999.
VALID_EPOCH_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def time_bucket_index(epoch_ms: str, bucket_ms: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp; negative before 1970."""
    return expr(f"(({epoch_ms}) - pmod({epoch_ms}, {bucket_ms})) div {bucket_ms}")


def next_boundary_ms(epoch_ms: str, bucket_ms: int) -> Column:
    """Return the first bucket boundary at or after a timestamp."""
    return expr(f"({epoch_ms}) + pmod(-({epoch_ms}), {bucket_ms})")


def utc_date(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if the day number overflows ``int``."""
    return date_from_unix_date(time_bucket_index(epoch_ms, DAY_MS).try_cast("int"))


def midnight_s(date: str) -> Column:
    """Return the start of a date in epoch seconds."""
    return expr(f"unix_date({date}) * {DAY_S}L")


def midnight_ms(date: str) -> Column:
    """Return the start of a date in epoch milliseconds."""
    return expr(f"unix_date({date}) * {DAY_MS}L")


def explode_calendar_periods(date: str) -> Column:
    """Explode a date into ``period_kind, period_start`` rows for its day, week and month."""
    return expr(
        f"stack(3, 'day', {date}, 'week', trunc({date}, 'week'), 'month', trunc({date}, 'month'))"
        " AS (period_kind, period_start)"
    )
