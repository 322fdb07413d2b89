"""Parsing of the till's ``dd/MM/yyyy HH:mm`` invoice dates.

The till writes day/month/year hour:minute, usually zero-padded but sometimes
not (``1/4/2011 9:05``).  Parsing splits the text and builds the timestamp from
its parts, which keeps the result independent of the session time zone (a
pattern parse into a zoned timestamp would shift or reject wall-clock times in
a daylight-saving gap) and returns NULL, never an error, for bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year hour:minute; leading zeros are optional.
INVOICE_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}\z"


def _parts(text: Column) -> list[Column]:
    """Year, month, day, hour and minute of text already known to match the pattern.

    Plain substring cuts around the separators: far cheaper per row than a
    regular-expression split, which would also be evaluated once per part.
    """
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    hour = F.substring_index(F.substring_index(text, " ", -1), ":", 1)
    minute = F.substring_index(text, ":", -1)
    return [part.try_cast("int") for part in (year, month, day, hour, minute)]


def invoice_ts(text: Column) -> Column:
    """Wall-clock invoice time as ``timestamp_ntz``; NULL when the text does not parse."""
    year, month, day, hour, minute = _parts(text)
    return F.when(text.rlike(INVOICE_DATE_PATTERN), F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))


def invoice_instant_utc(text: Column) -> Column:
    """The invoice time read as UTC, as an instant comparable with load times."""
    year, month, day, hour, minute = _parts(text)
    return F.when(
        text.rlike(INVOICE_DATE_PATTERN),
        F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC")),
    )


def month_key(ts: Column) -> Column:
    """``MM/yyyy`` of a parsed timestamp (NULL stays NULL)."""
    return F.when(ts.isNotNull(), F.format_string("%02d/%04d", F.month(ts), F.year(ts)))


def utc_day(instant: Column) -> Column:
    """Calendar day (UTC) of a zoned timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
