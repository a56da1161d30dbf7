"""Arithmetic on wall-clock timestamps (`timestamp_ntz`), treating every day as 24 hours.

`date_trunc`, `timestampdiff` and `date_format` convert through the session time zone and shift
timestamps that fall in a DST gap. The expressions here are independent of the session time zone.
"""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def midnight_epoch_hour(date: str) -> str:
    """Return the epoch hour of 00:00 on the given date."""
    return f"(unix_date({date}) * 24L)"


def to_epoch_hour(ts: str) -> str:
    """Convert a timestamp to hours since 1970-01-01 00:00, rounded down."""
    return f"({midnight_epoch_hour(f'CAST({ts} AS DATE)')} + hour({ts}))"


def from_epoch_hour(epoch_hour: str | int) -> str:
    """Convert an epoch hour to the timestamp at the start of that hour."""
    return f"({EPOCH} + ({epoch_hour}) * INTERVAL 1 HOUR)"


def is_whole_hour(ts: str) -> str:
    """Check whether a timestamp is exactly on the hour. Null input yields null."""
    return f"(minute({ts}) = 0 AND extract(SECOND FROM {ts}) = 0)"


def period_index(epoch_hour: str, period_hours: int) -> str:
    """Return the index of the tumbling window that contains the epoch hour."""
    return f"floor(({epoch_hour}) / {period_hours})"


def period_start(epoch_hour: str, period_hours: int) -> str:
    """Return the start timestamp of the tumbling window that contains the epoch hour."""
    return from_epoch_hour(f"{period_index(epoch_hour, period_hours)} * {period_hours}")


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def is_late_arrival(ts: str, arrival_ts: str, max_delay_hours: int) -> str:
    """Check whether `arrival_ts` is more than `max_delay_hours` after `ts`."""
    return f"({arrival_ts} > {ts} + INTERVAL {max_delay_hours} HOURS)"
