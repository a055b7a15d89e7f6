"""Date, ISO week and local time expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.text import trimmed
from airshed.rules import HOURS_PER_DAY, TIME_ZONE


def try_make_date(year: str, month: str, day: str) -> Column:
    """Build a date from three integer columns; null if invalid or outside years 1 to 9999."""
    return F.expr(
        f"IF({year} BETWEEN 1 AND 9999,"
        f" CAST(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0) AS DATE), NULL)"
    )


def iso_date(text: Column | str) -> Column:
    """Trim and parse a ``YYYY-MM-DD`` string, returning null if it is not a valid date."""
    trimmed_text = trimmed(text)
    return F.when(
        trimmed_text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        trimmed_text.try_cast("date"),
    )


def iso_year(date: str) -> Column:
    """Return the ISO week-numbering year of a date, e.g. 2025 for 2024-12-30."""
    return F.expr(f"extract(YEAROFWEEK FROM {date})")


def week_start(date: str) -> Column:
    """Return the Monday of a date's ISO week."""
    return F.expr(f"date_sub({date}, weekday({date}))")


def year_week(date: str) -> Column:
    """Format a date as an ISO week label, e.g. ``2025-W01``. Labels sort chronologically."""
    return F.expr(
        f"concat(lpad(extract(YEAROFWEEK FROM {date}), 4, '0'), '-W',"
        f" lpad(weekofyear({date}), 2, '0'))"
    )


def year_month(date: str) -> Column:
    """Format a date as a month label, e.g. ``2025-01``."""
    return F.expr(
        f"concat(lpad(year({date}), 4, '0'), '-', lpad(month({date}), 2, '0'))"
    )


def is_weekend(date: str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def to_hour_index(date: str, hour: str) -> Column:
    """Return wall-clock hours since 1970, counting 24 per day even across DST transitions."""
    return F.expr(f"CAST(unix_date({date}) AS BIGINT) * {HOURS_PER_DAY} + {hour}")


def from_hour_index(hour_index: str) -> tuple[Column, Column]:
    """Convert an hour index to a date and an hour; the inverse of ``to_hour_index``."""
    return (
        F.expr(
            f"date_from_unix_date(CAST(floor({hour_index} / {HOURS_PER_DAY}) AS INT))"
        ),
        F.expr(f"CAST(pmod({hour_index}, {HOURS_PER_DAY}) AS INT)"),
    )


def local_to_epoch(date: str, hour: str | int) -> Column:
    """Convert a date and hour in the monitoring network's time zone to epoch seconds.

    The nonexistent hour at the spring DST transition resolves to the next hour. The ambiguous
    hour in autumn resolves to its first occurrence.
    """
    return F.expr(
        f"unix_seconds(make_timestamp_ltz(year({date}), month({date}), day({date}),"
        f" {hour}, 0, 0, '{TIME_ZONE}'))"
    )


def _utc_time(epoch_s: str) -> Column:
    return F.expr(
        f"timestampadd(SECOND, {epoch_s}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def local_time(epoch_s: str) -> Column:
    """Convert epoch seconds to a local timestamp in the monitoring network's time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(TIME_ZONE), _utc_time(epoch_s))


def format_local_time(epoch_s: str) -> Column:
    """Format epoch seconds as local time with a UTC offset, e.g. ``2024-10-27 02:00:00+02:00``."""
    local_ts = local_time(epoch_s)
    offset = F.timestamp_diff("SECOND", _utc_time(epoch_s), local_ts)
    abs_offset = F.abs(offset)
    hours, minutes, seconds = (
        F.lpad(F.floor(part).cast("string"), 2, "0")
        for part in (abs_offset / 3600, abs_offset % 3600 / 60, abs_offset % 60)
    )
    return F.concat(
        local_ts.cast("string"),
        F.when(offset < 0, "-").otherwise("+"),
        F.concat_ws(":", hours, minutes, F.when(abs_offset % 60 > 0, seconds)),
    )


def parse_epoch_seconds(text: str) -> Column:
    """Parse the output of ``format_local_time`` into epoch seconds.

    Avoids a timestamp cast, which would look up the offset as a time zone for every row.
    """
    fields = [f"INT(substr({text}, {position}, 2))" for position in range(12, 28, 3)]
    fields[-1] = f"IF(octet_length({text}) > 25, {fields[-1]}, 0)"
    time_of_day, offset = (
        "{} * 3600 + {} * 60 + {}".format(*hms) for hms in (fields[:3], fields[3:])
    )
    sign = f"IF(substr({text}, 20, 1) = '-', -1, 1)"
    return F.expr(
        f"unix_date(DATE({text})) * 86400L + {time_of_day} - {sign} * ({offset})"
    )
