"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def midnight_utc(d) -> Column:
    """Timestamp of 00:00 UTC on a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * _SECONDS_PER_DAY)


def parse_short_date(c) -> Column:
    """Read ``dd?MM?yy`` by position (any single separator), century 20."""
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    ok = c.rlike("^[0-9]{2}.[0-9]{2}.[0-9]{2}$")
    text = F.concat(F.lit("20"), F.substring(c, 7, 2), F.lit("-"), F.substring(c, 4, 2), F.lit("-"),
                    F.substring(c, 1, 2))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_dotted_date(c) -> Column:
    """Read ``yyyy.MM.dd`` text as a date; anything else gives NULL."""
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(c.rlike("^[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}$"), F.try_to_date(c, "yyyy.MM.dd"))
