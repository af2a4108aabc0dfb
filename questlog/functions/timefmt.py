"""Instants and durations from the console service's ISO-8601 texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from questlog.functions.numeric import div_round_half_even

ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
DURATION_PATTERN = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?\z"


def iso_utc_instant(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z' as an instant, to the microsecond; NULL otherwise.

    The 'X' zone letter reads 'Z' as UTC, so the session time zone never matters.
    """
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
    return F.when(text.rlike(ISO_UTC_PATTERN), parsed)


def _part(text: Column, group: int) -> Column:
    digits = F.regexp_extract(text, DURATION_PATTERN, group)
    return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def duration_minutes(text: Column) -> Column:
    """'PT#H#M#S' (each part optional) as minutes, half-even to one decimal; NULL if it does not match."""
    seconds = F.try_add(
        F.try_add(F.try_multiply(_part(text, 1), F.lit(3600)), F.try_multiply(_part(text, 2), F.lit(60))),
        _part(text, 3),
    )
    return F.when(text.rlike(DURATION_PATTERN), div_round_half_even(seconds, F.lit(6)) / 10.0)


def epoch_seconds_instant(seconds: Column) -> Column:
    """Whole epoch seconds as an instant (0 is 1970-01-01T00:00:00Z)."""
    return F.timestamp_seconds(seconds)


def hour_start(ts: Column) -> Column:
    """The UTC hour an instant falls in, independent of the session time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(hour)))
