"""Time arithmetic in UTC.

Feed timestamps are epoch milliseconds. A *slot* is the index of a 15-minute interval since the epoch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadloom.functions.common import as_column, first_match, single_bit

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SLOT_MINUTES = 15
SLOT_MS = SLOT_MINUTES * MINUTE_MS
SLOTS_PER_HOUR = HOUR_MS // SLOT_MS
SLOTS_PER_DAY = DAY_MS // SLOT_MS

# Unlike its window count, a location's poll count is unbounded, so polls are sorted within time blocks.
POLL_BLOCK_MS = 6 * HOUR_MS

# How long a stream waits for late readings before it closes a window.
WATERMARK_MINUTES = 2

# Inclusive hour range of each time-of-day band; all other hours are off-peak.
TIME_BANDS = {"overnight": (0, 4), "peak_am": (7, 9), "peak_pm": (16, 19)}
OFF_PEAK = "off_peak"

# ISO numbers of the weekend days: Friday and Saturday.
WEEKEND_DAYS = (5, 6)

_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_SECONDS = r"\d\d(?:[.,]\d+)?"
_COMPLETE_INSTANT = rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}$"
_EXTENDED_FORMAT = rf"\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::{_SECONDS})?{_ZONE}?)?"
_BASIC_FORMAT = rf"\d{{8}}T\d{{4}}(?:{_SECONDS})?{_ZONE}?"

# Regex replacements, applied in order, that add missing separators, time of day, seconds and time zone.
_ISO_NORMALIZATION_RULES = {
    r"^(\d{4})(\d\d)(\d\dT\d\d)(\d\d)": "$1-$2-$3:$4:",
    r"^.{10}$": "$0T00:00",
    r"^(.{16}):?+(?!\d)": "$1:00",
    r"^.{17}[\d.]+$": "$0Z",
}


def event_time(millis: Column | str = "ingested_at") -> Column:
    """Convert epoch milliseconds to a timestamp, floored to whole seconds."""
    return F.timestamp_seconds(F.floor(as_column(millis) / 1000))


def utc_date(millis: Column | str = "ingested_at") -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(millis) / DAY_MS).cast("int"))


def utc_hour(millis: Column | str = "ingested_at") -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch milliseconds."""
    return F.pmod(F.floor(as_column(millis) / HOUR_MS), F.lit(24)).cast("int")


def slot_from_millis(millis: Column | str = "ingested_at") -> Column:
    """Convert epoch milliseconds to a slot index."""
    return F.floor(as_column(millis) / SLOT_MS)


def date_from_timestamp(timestamp: Column | str = "window_start") -> Column:
    """Extract the UTC date from a timestamp."""
    return utc_date(F.unix_millis(timestamp))


def hour_from_timestamp(timestamp: Column | str = "window_start") -> Column:
    """Extract the UTC hour of day from a timestamp."""
    return utc_hour(F.unix_millis(timestamp))


def slot_from_timestamp(timestamp: Column | str = "window_start") -> Column:
    """Convert a timestamp to a slot index."""
    return slot_from_millis(F.unix_millis(timestamp))


def slot_start(slot: Column | str = "slot") -> Column:
    """Return the start timestamp of a slot."""
    return F.timestamp_millis(as_column(slot) * SLOT_MS)


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def time_key(slot: Column | str) -> Column:
    """Return a slot's index within its UTC day (0 to 95)."""
    return F.pmod(as_column(slot), F.lit(SLOTS_PER_DAY)).cast("smallint")


def day_coverage_bitmap(millis: Column | str = "ingested_at") -> Column:
    """Aggregate rows into a string of 96 bits marking which slots of the day have data, last slot first.

    Uses two bitmasks to avoid sorting or shuffling distinct values.
    """
    slot = time_key(slot_from_millis(millis))
    mask_width = SLOTS_PER_DAY // 2
    masks = [
        F.bit_or(F.when(in_range, single_bit(slot % mask_width)).otherwise(0))
        for in_range in (slot >= mask_width, slot < mask_width)
    ]
    return F.concat(*(F.lpad(F.bin(mask), mask_width, "0") for mask in masks))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(
    date: Column | str, weekend_days: tuple[int, ...] = WEEKEND_DAYS
) -> Column:
    """Check whether a date falls on the weekend."""
    return iso_weekday(date).isin(*weekend_days)


def time_band(hour: Column) -> Column:
    """Map an hour to its time-of-day band."""
    return first_match(
        {band: hour.between(*hours) for band, hours in TIME_BANDS.items()}, OFF_PEAK
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 calendar date and time, assuming UTC if it has no time zone. Other input returns null.

    A plain cast would default to the session time zone and accept partial values
    such as `2025` or `T10:00:00`.
    """
    text = F.trim(text)
    normalized = F.replace(text, F.lit(","), F.lit("."))
    for pattern, replacement in _ISO_NORMALIZATION_RULES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    is_iso_format = text.rlike(f"^(?:{_EXTENDED_FORMAT}|{_BASIC_FORMAT})$")
    return (
        F.when(text.rlike(_COMPLETE_INSTANT), text)
        .when(is_iso_format, normalized)
        .try_cast("timestamp_ltz")
    )
