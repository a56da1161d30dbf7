"""IANA time zone conversions and DST handling for wall-clock timestamps."""

from hourline.functions.clock import seconds_between

# Enough steps to narrow a full day down to one second.
_BINARY_SEARCH_STEPS = 18


def to_utc(ts: str, zone: str) -> str:
    """Convert local time to UTC.

    Ambiguous times resolve to their first occurrence; times in a DST gap shift forward.
    """
    return f"convert_timezone({zone}, 'UTC', {ts})"


def to_local(utc: str, zone: str) -> str:
    """Convert a UTC timestamp to local time in the given zone."""
    return f"convert_timezone('UTC', {zone}, {utc})"


def has_later_occurrence(ts: str, utc: str, zone: str) -> str:
    """Check whether local time `ts`, observed at `utc`, occurs again after the clocks go back."""
    next_day_local = to_local(f"{utc} + INTERVAL 24 HOURS", zone)
    dst_shift = f"({ts} + INTERVAL 24 HOURS - {next_day_local})"
    return f"({dst_shift} > INTERVAL 0 SECONDS AND {to_local(f'{utc} + {dst_shift}', zone)} = {ts})"


def dst_gap_transition(ts: str, utc: str, zone: str) -> str:
    """Return the UTC time of the DST transition that skipped `ts`, given `utc` from `to_utc`.

    Transitions fall on a whole second, so this binary-searches backward from `utc` for the earliest
    second whose local time is still after `ts`.
    """
    truncated_utc = (
        f"({utc} - make_dt_interval(0, 0, 0, extract(SECOND FROM {utc}) % 1))"
    )
    candidate = "(found - shiftleft(1, halving) * INTERVAL 1 SECOND)"
    return (
        f"aggregate(sequence({_BINARY_SEARCH_STEPS - 1}, 0, -1), {truncated_utc}, "
        f"(found, halving) -> IF({to_local(candidate, zone)} > {ts}, {candidate}, found))"
    )


def utc_offset_minutes(ts: str, zone: str) -> str:
    """Return the UTC offset of a local time in minutes, or 0 if the zone is null."""
    return f"coalesce({seconds_between(to_utc(ts, zone), ts)} DIV 60, 0)"


def format_with_offset(ts: str, offset_minutes: str) -> str:
    """Format a local time with its UTC offset, e.g. `2023-03-12 05:00:00+07:00`."""
    return (
        f"concat(CAST({ts} AS STRING), IF({offset_minutes} < 0, '-', '+'), "
        f"lpad(abs({offset_minutes}) DIV 60, 2, '0'), ':', lpad(abs({offset_minutes}) % 60, 2, '0'))"
    )
