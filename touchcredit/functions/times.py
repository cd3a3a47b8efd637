"""Time expressions that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text accepted by the cleaners: date, a space or a 'T', then the time.
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_time(text: Column | str, tz: str, reject_ambiguous: bool = False) -> Column:
    """The instant named by wall-clock text read in zone ``tz``.

    Accepts exactly ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` naming a
    real calendar time; anything else (empty, 'N/A', day-first dates, month 00,
    February 30th, padded text) gives null instead of failing the job.

    With ``reject_ambiguous``, wall times that a daylight-saving change skips
    (spring forward) or repeats (fall back) give null too, rather than Spark's
    choice of one instant. The check assumes shifts of at most one hour.
    """
    text = _col(text)
    normalized = F.when(text.rlike(WALL_TIME_PATTERN), F.regexp_replace(text, "T", " "))
    instant = F.try_to_timestamp(F.concat(normalized, F.lit(" " + tz)), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    if not reject_ambiguous:
        return instant
    wall = F.try_to_timestamp(F.concat(normalized, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    hour = F.expr("INTERVAL 1 HOUR")

    def wall_of(ts: Column) -> Column:
        return F.from_utc_timestamp(ts, tz)

    skipped = wall_of(instant) != wall
    repeated = (wall_of(instant + hour) == wall) | (wall_of(instant - hour) == wall)
    return F.when(~skipped & ~repeated, instant)


def _unix_date(micros: Column) -> Column:
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return _unix_date(F.unix_micros(_col(ts)))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant on the wall clocks of zone ``tz``."""
    return _unix_date(F.unix_micros(F.from_utc_timestamp(_col(ts), tz)))


def day_name(d: Column | str) -> Column:
    """Full English weekday name of a date, e.g. 'Monday'."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name of a date, e.g. 'January'."""
    return F.date_format(_col(d), "MMMM")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number without its year; 2024-12-30 is in week 1."""
    return F.weekofyear(_col(d)).cast("int")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)
