"""Time expressions for transit data.

Archive instants are UTC. Schedules are written in local time of the agency
(``America/New_York`` by default) with service days that may run past 24:00, and a
service day is taken to start at 03:00 local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/New_York"
SERVICE_DAY_ROLLBACK_HOURS = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gtfs_time_to_seconds(c: Column | str) -> Column:
    """Seconds after service-day midnight of ``H:MM:SS`` text (hours may exceed 23).

    NULL when the text is empty, absent or not of that form.
    """
    t = F.trim(_col(c))
    pattern = r"^(\d+):(\d{1,2}):(\d{1,2})$"
    h = F.substring_index(t, ":", 1).cast("bigint")
    m = F.substring_index(F.substring_index(t, ":", 2), ":", -1).cast("bigint")
    s = F.substring_index(t, ":", -1).cast("bigint")
    return F.when(t.rlike(pattern), h * 3600 + m * 60 + s)


def add_seconds_ntz(day: Column | str, seconds: Column | str) -> Column:
    """Zone-less local datetime: midnight of ``day`` plus ``seconds`` (may roll past midnight)."""
    return _col(day).cast("timestamp_ntz") + F.make_dt_interval(
        secs=_col(seconds).cast("decimal(18,6)")
    )


def local_service_date(ts: Column | str, tz: str = DEFAULT_TZ,
                       rollback_hours: int = SERVICE_DAY_ROLLBACK_HOURS) -> Column:
    """Local service date of a UTC instant: local date of ``ts - rollback_hours``."""
    shifted = _col(ts) - F.expr(f"INTERVAL {int(rollback_hours)} HOURS")
    return F.to_date(F.from_utc_timestamp(shifted, tz))


def local_to_instant(local_ntz: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """UTC instant of a zone-less local datetime in zone ``tz``."""
    return F.to_utc_timestamp(_col(local_ntz).cast("timestamp"), tz)


def local_hour(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local hour of day (0-23) of a UTC instant."""
    return F.hour(F.from_utc_timestamp(_col(ts), tz))


def pick_label(day: Column | str) -> Column:
    """Week label ``YYYY-Wn``: calendar year, ISO week number unpadded (2024-12-30 is ``2024-W1``)."""
    d = _col(day)
    return F.concat(F.year(d).cast("string"), F.lit("-W"), F.weekofyear(d).cast("string"))


def hour_type(hour: Column | str) -> Column:
    """Peak bucket of a local hour: 6-8 ``am_peak``, 16-18 ``pm_peak``, else ``off_peak``."""
    h = _col(hour)
    return (
        F.when(h.isin(6, 7, 8), F.lit("am_peak"))
        .when(h.isin(16, 17, 18), F.lit("pm_peak"))
        .otherwise(F.lit("off_peak"))
    )


def punctuality(seconds_diff: Column | str, early_below: int = -59, late_above: int = 300) -> Column:
    """Punctuality class: ``early`` below -59 s, ``late`` above 300 s, else ``on_time``."""
    d = _col(seconds_diff)
    return (
        F.when(d < early_below, F.lit("early"))
        .when(d > late_above, F.lit("late"))
        .otherwise(F.lit("on_time"))
    )


def whole_units_between(unit: str, start: Column | str, end: Column | str) -> Column:
    """Whole ``unit`` (HOUR, MINUTE, DAY) between two instants, truncated toward zero."""
    return F.timestamp_diff(unit, _col(start), _col(end))
