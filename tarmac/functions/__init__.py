"""Scalar column expressions: text parsing, display formatting, geography."""

from tarmac.functions.geo import haversine_miles
from tarmac.functions.parse import (
    date_text_forms,
    flight_date,
    flight_number,
    hhmm_hour,
    hhmm_minutes,
    hhmm_number,
    is_decimal_text,
    is_us_date,
    utc_day,
    utc_text,
    whole_number,
)
from tarmac.functions.text import marker_label, minutes_text, thousands

__all__ = [
    "date_text_forms",
    "flight_date",
    "flight_number",
    "haversine_miles",
    "hhmm_hour",
    "hhmm_minutes",
    "hhmm_number",
    "is_decimal_text",
    "is_us_date",
    "marker_label",
    "minutes_text",
    "thousands",
    "utc_day",
    "utc_text",
    "whole_number",
]
