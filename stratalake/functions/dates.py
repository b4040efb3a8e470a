"""Date parsing and date arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each accepted text layout of a calendar date: a shape check plus the parse pattern.
# The shape check keeps lenient parsing (one-digit months, extra digits) out.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
    "dd.MM.yyyy": r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_text(v: Column, layout: str) -> Column:
    """Rearrange text already checked against ``layout`` into yyyy-MM-dd."""
    if layout == "yyyy-MM-dd":
        return v
    if layout == "yyyy/MM/dd":
        return F.translate(v, "/", "-")
    if layout == "dd.MM.yyyy":
        return F.concat(F.substring(v, 7, 4), F.lit("-"), F.substring(v, 4, 2), F.lit("-"),
                        F.substring(v, 1, 2))
    if layout == "MM/dd/yyyy":
        return F.concat(F.substring(v, 7, 4), F.lit("-"), F.substring(v, 1, 2), F.lit("-"),
                        F.substring(v, 4, 2))
    return None


def parse_date(c, patterns=("yyyy-MM-dd",)) -> Column:
    """First layout that reads the text as a real calendar date, else NULL.

    Known layouts are checked by shape and then read as ISO text (a cheap cast that
    rejects impossible dates such as 2022-13-45 or 2022-02-29); other patterns go through
    ``try_to_date``."""
    v = _col(c)
    out = None
    for p in patterns:
        shape = DATE_LAYOUTS.get(p)
        iso = _iso_text(v, p) if shape is not None else None
        if iso is not None:
            parsed = F.when(v.rlike(shape), iso.try_cast("date"))
        else:
            parsed = F.try_to_date(v, p)
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def parse_local_datetime(c) -> Column:
    """ISO local date-time text (yyyy-MM-ddTHH:mm:ss) as timestamp_ntz, the same in any session time zone."""
    v = _col(c)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
    return F.when(v.rlike(shape), v.try_cast("timestamp_ntz"))


def whole_years_between(start, end) -> Column:
    """Completed years from ``start`` to ``end`` (age on a date): the year difference,
    minus one when the anniversary has not yet been reached in the end year."""
    s, e = _col(start), _col(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)


def add_interval(c, datepart: str, n: int) -> Column:
    """``c`` plus ``n`` units of ``datepart`` (day, week, month, quarter, year, hour, ...)."""
    return F.timestamp_add(datepart.upper(), F.lit(int(n)), _col(c))


def units_between(start, end, datepart: str) -> Column:
    """Whole ``datepart`` units from ``start`` to ``end``."""
    return F.timestamp_diff(datepart.upper(), _col(start), _col(end))


def local_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp_ntz, the same in any session time zone."""
    v = _col(c)
    seconds = (F.unix_date(v.cast("date")).cast("long") * 24 + F.hour(v)) * 3600 + F.minute(v) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), v) * 1_000_000).cast("long")
