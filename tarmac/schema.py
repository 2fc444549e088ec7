"""Column names and schemas of the delivered and cleaned flight tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one delivered carrier file, in file order (all cells are text).
FILE_COLUMNS = [
    "FlightDate",
    "Reporting_Airline",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "CRSArrTime",
    "ArrTime",
    "ArrDelay",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "Distance",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Columns the loader adds to each delivered line.
LOAD_COLUMNS = ["source_file", "loaded_at"]

RECORD_COLUMNS = FILE_COLUMNS + LOAD_COLUMNS

FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FILE_COLUMNS])

RECORD_SCHEMA = T.StructType(
    list(FILE_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Measures delivered as decimal text and cleaned to whole minutes (or miles, or flags).
# Maps the delivered column to its cleaned name.
MEASURES = {
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
    "Distance": "distance",
    "Cancelled": "cancelled",
    "Diverted": "diverted",
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
}

# Measures a file must parse for its row to count as valid (Diverted is not checked).
VALIDATED_MEASURES = [
    "DepDelay",
    "ArrDelay",
    "Distance",
    "Cancelled",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# The five delay causes, in display order: label and cleaned column.
CAUSES = [
    ("carrier", "carrier_delay"),
    ("weather", "weather_delay"),
    ("nas", "nas_delay"),
    ("security", "security_delay"),
    ("late_aircraft", "late_aircraft_delay"),
]

CLEAN_COLUMNS = [
    "flight_date",
    "airline",
    "tail_number",
    "flight_number",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "distance",
    "cancelled",
    "diverted",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "source_file",
    "loaded_at",
]

AIRPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("IATA_CODE", T.StringType(), True),
        T.StructField("LATITUDE", T.DoubleType(), True),
        T.StructField("LONGITUDE", T.DoubleType(), True),
    ]
)

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("iata_code", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

# Columns of the seven-column search preview, which is also its sort order.
SEARCH_PREVIEW_COLUMNS = [
    "flight_date",
    "airline",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
]
