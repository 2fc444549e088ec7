"""Display text for dashboard figures, built with Spark's formatting functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(col: Column | str) -> Column:
    """A count written with a comma every three digits and no decimals ('1,234,567')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)


def minutes_text(col: Column | str, decimals: int) -> Column:
    """A mean in minutes rounded half-to-even on its exact value, plus ' min'; null stays null.

    ``format_number`` with a pattern rounds the binary value exactly and writes no
    thousands separators ('5.34 min', '-0.50 min').
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.when(c.isNotNull(), F.concat(F.call_function("format_number", c, F.lit(pattern)), F.lit(" min")))


def marker_label(code: Column | str, departures: Column | str) -> Column:
    """Map label such as 'ABC: 5120 departures'."""
    c = F.col(code) if isinstance(code, str) else code
    n = F.col(departures) if isinstance(departures, str) else departures
    return F.concat(c, F.lit(": "), n.cast("string"), F.lit(" departures"))
