"""Date and time expressions that are independent of the session time zone.

Clicks use instants (``timestamp``) and orders use wall-clock times (``timestamp_ntz``). Spark's casts
between the two, and from ``timestamp`` to ``date``, use the session time zone; these expressions use UTC.
"""

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def window_offset_micros(timestamp: str, seconds: int) -> str:
    """Return the microseconds elapsed since the start of the timestamp's epoch-aligned window."""
    return f"pmod(unix_micros({timestamp}), {seconds * MICROS_PER_SECOND})"


def window_number(timestamp: str, seconds: int) -> str:
    """Return the index of the epoch-aligned window that contains the timestamp."""
    return f"((unix_micros({timestamp}) - {window_offset_micros(timestamp, seconds)}) div {seconds * MICROS_PER_SECOND})"


def to_utc_date(timestamp: str) -> str:
    """Return the timestamp's date in UTC."""
    return f"date_from_unix_date(CAST({window_number(timestamp, DAY)} AS int))"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({timestamp}))"


def from_utc_ntz(timestamp_ntz: str) -> str:
    """Convert a whole-second ``timestamp_ntz`` in UTC to a ``timestamp``."""
    return f"timestamp_seconds({seconds_between(_EPOCH, timestamp_ntz)})"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return f"CAST({end} - {start} AS bigint)"


def days_between(start: str, end: str) -> str:
    """Return the calendar days from ``start`` to ``end``, both ``timestamp_ntz``."""
    return f"datediff(CAST({end} AS date), CAST({start} AS date))"
