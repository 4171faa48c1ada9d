"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation and needs no Python worker.

Times in the portal logs are epoch milliseconds.  The portal runs on a fixed
UTC+8 clock, so calendar fields are derived with integer arithmetic on the
instant shifted by a fixed offset: the result does not depend on the session
time zone or on the machine's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
LOCAL_OFFSET_HOURS = 8


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# device ids
# --------------------------------------------------------------------------

def device_id(c) -> Column:
    """Trimmed, upper-cased device id; NULL stays NULL and blank stays ''."""
    return F.upper(F.trim(col(c)))


def compact_device(c, strip: str = ":-") -> Column:
    """Device id trimmed, upper-cased and with separator characters removed."""
    return F.translate(F.upper(F.trim(col(c))), strip, "")


def colon_mac(c, strict: bool = False) -> Column:
    """A 12-character id gets a ':' after every two characters; others are kept or, if ``strict``, become NULL.

    The input is expected to be trimmed and upper-cased already.
    """
    c = col(c)
    formatted = F.when(F.length(c) == 12, F.regexp_replace(c, "(..)(?!$)", "$1:"))
    return formatted if strict else formatted.otherwise(c)


def colon_device(c, unquote: bool = False) -> Column:
    """Trim, upper-case and colon-format a device id (optionally removing '"')."""
    c = col(c)
    if unquote:
        c = F.replace(c, F.lit('"'), F.lit(""))
    return colon_mac(F.upper(F.trim(c)))


def is_present(c) -> Column:
    """True when the value is neither NULL nor blank after trimming."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "")


def slug(c) -> Column:
    """Replace every character outside [a-zA-Z0-9 ] with '-'."""
    return F.regexp_replace(col(c), "[^a-zA-Z0-9 ]", "-")


# --------------------------------------------------------------------------
# numbers
# --------------------------------------------------------------------------

def digits_to_long(c, exact_digits: int | None = None) -> Column:
    """bigint when the trimmed text is all digits (optionally of a fixed length), else NULL."""
    t = F.trim(col(c))
    pattern = "^[0-9]+$" if exact_digits is None else f"^[0-9]{{{exact_digits}}}$"
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def number_or_zero(c) -> Column:
    """bigint of an all-digit value; blank, NULL, 'null' and other text give 0."""
    return F.coalesce(digits_to_long(c), F.lit(0).cast("bigint"))


def rate(numerator, denominator, digits: int | None = 4) -> Column:
    """Ratio, rounded unless ``digits`` is None; 0 when either side is 0 or NULL."""
    n, d = col(numerator), col(denominator)
    ratio = n.cast("double") / d.cast("double")
    return F.when((F.coalesce(n, F.lit(0)) == 0) | (F.coalesce(d, F.lit(0)) == 0), F.lit(0.0)) \
        .otherwise(ratio if digits is None else F.round(ratio, digits))


# --------------------------------------------------------------------------
# time
# --------------------------------------------------------------------------

def _shifted(ms, offset_hours: int) -> Column:
    return col(ms) + F.lit(offset_hours * HOUR_MS)


def local_day(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar day (DateType) of an epoch-ms instant at a fixed UTC offset."""
    return F.date_from_unix_date(F.floor(_shifted(ms, offset_hours) / DAY_MS).cast("int"))


def local_hour(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Hour of day 0-23 of an epoch-ms instant at a fixed UTC offset."""
    return F.floor(F.pmod(_shifted(ms, offset_hours), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def local_second_of_day(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Whole seconds since local midnight."""
    return F.floor(F.pmod(_shifted(ms, offset_hours), F.lit(DAY_MS)) / 1000).cast("int")


def day_key(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """yyyyMMdd text of the local day."""
    return F.date_format(local_day(ms, offset_hours), "yyyyMMdd")


def hour_key(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """yyyyMMddHH text of the local hour."""
    return F.concat(day_key(ms, offset_hours), F.lpad(local_hour(ms, offset_hours).cast("string"), 2, "0"))


def month_key(day) -> Column:
    """yyyyMM text of a date."""
    return F.date_format(col(day), "yyyyMM")


def day_start_ms(day_literal: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """Epoch ms of local midnight of a 'yyyy-MM-dd' or 'yyyyMMdd' day (a driver-side constant)."""
    import datetime as _dt
    text = day_literal.replace("-", "")
    d = _dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    epoch_days = (d - _dt.date(1970, 1, 1)).days
    return epoch_days * DAY_MS - offset_hours * HOUR_MS


def monday_of(day) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col(day), F.weekday(col(day)))


def week_index(day) -> Column:
    """Continuous Monday-based week number (week 0 starts on Monday 1969-12-29)."""
    return F.floor((F.unix_date(col(day)) + 3) / 7).cast("int")


def year_week_monday(day) -> Column:
    """'%Y-%W' text: week of year with Monday first; days before the first Monday are week 00."""
    d = col(day)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


def parse_local_time(text, offset: str = "+0800") -> Column:
    """Instant of a 'yyyy-MM-dd HH:mm:ss' text read at a fixed offset; NULL unless it is a real time."""
    t = col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(t, F.lit(" " + offset)), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def millis_to_ts(ms) -> Column:
    """TimestampType instant of epoch milliseconds."""
    return F.timestamp_millis(col(ms))
