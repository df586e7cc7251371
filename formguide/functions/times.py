"""Timestamp helpers for game start times. The library represents all times as ``timestamp_ntz`` in UTC."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    lit,
    make_dt_interval,
    regexp_replace,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from formguide.functions.text import strip_space

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_ZONE = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_ISO_TIME = rf"\A{_DATE}(?:[T ]{_CLOCK}(?:{_ZONE})?)?\z"
_ISO_VARIANT_REWRITES = (
    (r"([T ]\d\d:\d\d)(?![:\d.])", "$1:00"),
    (r"(\.\d{6})\d+", "$1"),
    (r"(:[\d.]+[+-]\d\d)\z", "$1:00"),
    (r"(:[\d.]+[+-]\d\d)(\d\d)\z", "$1:$2"),
)


def utc(text: str) -> Column:
    """Return a UTC timestamp literal, e.g. ``utc("2024-01-01")``."""
    return lit(text).cast("timestamp_ntz")


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), utc("1970-01-01"))


def parse_time(text: Column) -> Column:
    """Strip whitespace and parse ISO-8601 text as a UTC timestamp. Return null if missing or malformed."""
    return parse_stripped_time(strip_space(text))


def parse_stripped_time(stripped: Column) -> Column:
    """Parse already stripped ISO-8601 text as a UTC timestamp. Return null if invalid.

    The date may be followed by ``T`` or a space, a time with up to six fractional digits, and ``Z`` or an
    offset. The offset defaults to UTC and the time defaults to midnight.
    """
    sign = stripped.substr(-6, 1)
    hours = stripped.substr(-5, 2)
    minutes = stripped.substr(-2, 2)
    has_offset = sign.isin("+", "-") & stripped.contains(":")
    offset = when(
        has_offset, hours.try_cast("int") * 60 + minutes.try_cast("int")
    ).otherwise(0)

    # The cast keeps the local time and ignores the offset, regardless of the session time zone.
    local_time = when(stripped.rlike(_ISO_TIME), stripped.try_cast("timestamp_ntz"))
    return local_time + make_dt_interval(
        mins=when(sign == "-", offset).otherwise(-offset)
    )


def parse_formatted_time(text: Column, pattern: str) -> Column:
    """Parse text as a UTC timestamp using a Spark datetime ``pattern``. Return null if it does not match.

    Month and day names must be in English. If the pattern has no zone, UTC is appended so that the session
    time zone and its DST gaps cannot affect the result.
    """
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    return instant_to_utc(try_to_timestamp(text, lit(pattern)))


def normalize_iso_time(text: Column) -> Column:
    """Normalize common ISO-8601 variants in stripped text to the format that ``parse_time`` accepts.

    Handles times without seconds, sub-microsecond precision, and offsets like ``-04`` or ``-0400``.
    """
    for pattern, replacement in _ISO_VARIANT_REWRITES:
        text = regexp_replace(text, pattern, replacement)
    return text


def time_status(text: Column) -> Column:
    """Return ``missing`` for null or blank text, ``ok`` if ``parse_time`` accepts it, and ``malformed`` otherwise."""
    is_blank = text.isNull() | (strip_space(text) == "")
    return (
        when(is_blank, "missing")
        .when(parse_time(text).isNotNull(), "ok")
        .otherwise("malformed")
    )


def game_day() -> Column:
    """Return the game's start date."""
    return col("commence_time").cast("date")


def baseball_season() -> Column:
    """Return the baseball season, which is the game's calendar year."""
    return year(game_day())


def football_season() -> Column:
    """Return the football season's start year. January and February games belong to the previous year's season."""
    return year(add_months(game_day(), -2))
