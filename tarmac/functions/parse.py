"""Column expressions that read delivered text cells.

All of them are built-in Spark expressions (no Python UDF) and never raise on
bad text, whatever the session's ANSI setting: unreadable cells become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the carrier files write it: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS_TEXT = r"^[0-9]+\z"
HHMM_TEXT = r"^[0-9]{3,4}\z"
DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})\z"
ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the cell is a decimal number, false for other text, null for null."""
    return _c(col).rlike(DECIMAL_TEXT)


def whole_number(col: Column | str) -> Column:
    """Decimal text truncated toward zero to an int ('-10.90' -> -10); anything else null."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double").try_cast("int"))


def flight_number(col: Column | str) -> Column:
    """Digits-only text as an int, leading zeros ignored ('0012' -> 12); other text null."""
    c = _c(col)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def flight_date(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` or ``MM/dd/yyyy`` day as a date; anything else null.

    The form is checked first, since Spark also takes signed years of more digits, so a
    day has exactly one text form per pattern -- see :func:`date_text_forms`.
    """
    c = _c(col)
    return F.when(c.rlike(DATE_TEXT), F.coalesce(F.try_to_date(c, ISO_DATE), F.try_to_date(c, US_DATE)))


def is_us_date(col: Column | str) -> Column:
    return F.try_to_date(_c(col), US_DATE).isNotNull()


def date_text_forms(day) -> list[str]:
    """The two delivered spellings of a day; equality on them is pushed to the file scan."""
    return [day.strftime("%Y-%m-%d"), day.strftime("%m/%d/%Y")]


def hhmm_minutes(col: Column | str) -> Column:
    """Scheduled ``hhmm`` text (3 or 4 digits) as minutes after midnight, 2400 read as 0.

    Text that is not a valid clock time gives null.
    """
    c = _c(col)
    v = c.try_cast("int")
    hours = F.floor(v / 100)
    mins = v % 100
    valid = c.rlike(HHMM_TEXT) & (mins < 60) & ((hours < 24) | ((hours == 24) & (mins == 0)))
    return F.when(valid, ((hours * 60 + mins) % 1440).cast("int"))


def hhmm_hour(col: Column | str) -> Column:
    """Hour of a 3- or 4-digit ``hhmm`` text (integer divided by 100), 24 read as 0."""
    c = _c(col)
    h = F.floor(c.try_cast("int") / 100).cast("int")
    return F.when(c.rlike(HHMM_TEXT), F.when(h == 24, F.lit(0)).otherwise(h))


def hhmm_number(col: Column | str) -> Column:
    """Scheduled time text read as a plain integer (for ordering legs of a day)."""
    c = _c(col)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_text(ts: Column | str, fraction: bool = False) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone.

    With ``fraction`` the six microsecond digits follow, so the text sorts in time order.
    """
    micros = F.unix_micros(_c(ts))
    secs = F.floor(micros / 1_000_000)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int")).cast("string")
    sod = F.pmod(secs, F.lit(86400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    text = F.concat(day, F.lit(" "), clock)
    if fraction:
        text = F.concat(text, F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))
    return F.when(_c(ts).isNotNull(), text)
