"""Feed time texts.

The feed writes times as opaque text, ``YYYY-MM-DDTHH:MM:SS`` followed by a
UTC offset ``+HHMM`` or ``-HHMM``.  The same instant may be written with two
offsets; keys compare the text, durations compare instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$"
FEED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssZ"


def feed_instant(text: Column) -> Column:
    """The instant a feed time text denotes, or null when it does not read that way."""
    return F.when(
        text.rlike(FEED_TIME_TEXT), F.try_to_timestamp(text, F.lit(FEED_TIME_PATTERN))
    )


def feed_epoch_seconds(text: Column) -> Column:
    return F.unix_seconds(feed_instant(text))


def minutes_between(start_text: Column, end_text: Column) -> Column:
    """Whole minutes from start to end, rounded toward zero; null if either is unreadable."""
    diff = feed_epoch_seconds(end_text) - feed_epoch_seconds(start_text)
    return (diff / F.lit(60)).cast("bigint")


def start_date(text: Column) -> Column:
    """The date as written: the first ten characters (the whole text if shorter)."""
    return F.substring(text, 1, 10)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
