"""Sources: delivered flight files and tables, the airport lookup, the search log."""
from tarmac.sources.flights import (
    cache_flights,
    clean_flights,
    inferred_flight_schema,
    load_flights,
    read_flight_files,
    read_flight_records,
)

__all__ = [
    "cache_flights",
    "clean_flights",
    "inferred_flight_schema",
    "load_flights",
    "read_flight_files",
    "read_flight_records",
]
