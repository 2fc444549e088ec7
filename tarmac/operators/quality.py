"""Delivery checks: per-file quality, quarantine of bad rows, column profiles, delivery lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import functions as fx
from tarmac.schema import FILE_COLUMNS, MEASURES, RECORD_COLUMNS, VALIDATED_MEASURES
from tarmac.sources.flights import clean_flights, over_clean_flights


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def bad_date(col: str = "FlightDate") -> Column:
    return F.coalesce(fx.flight_date(col).isNull(), F.lit(True))


def blank(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def bad_measure() -> Column:
    # Non-null text that is not a decimal number ('NA' fails, null passes).
    return _any([F.coalesce(~fx.is_decimal_text(c), F.lit(False)) for c in VALIDATED_MEASURES])


def fractional(col: str) -> Column:
    return F.coalesce(fx.is_decimal_text(col) & F.col(col).rlike(r"\.[0-9]*[1-9]"), F.lit(False))


def file_quality_report(records: DataFrame) -> DataFrame:
    """Per delivered file: rows, unreadable dates, US-style dates, missing routes, bad
    measures, fractional delays and repeated rows.

    Rows are first grouped by their full content (copies collapse map-side); the file
    figures then weight each distinct row by its copies, and ``repeated`` is rows
    minus distinct rows.
    """
    distinct_rows = records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return distinct_rows.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("n").cast("bigint").alias("rows"),
        weighted(bad_date()).alias("bad_date"),
        weighted(F.coalesce(fx.is_us_date("FlightDate"), F.lit(False))).alias("us_dates"),
        weighted(blank("Origin") | blank("Dest")).alias("missing_route"),
        weighted(bad_measure()).alias("bad_measure"),
        weighted(fractional("DepDelay") | fractional("ArrDelay")).alias("fractional"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
    )


def rejection_reason() -> Column:
    """The first failed check of a delivered row, or null when it passes all of them."""
    return (
        F.when(bad_date(), "bad_date")
        .when(blank("Origin"), "missing_origin")
        .when(blank("Dest"), "missing_dest")
        .when(~F.coalesce(F.col("Flight_Number_Reporting_Airline").rlike(r"^[0-9]+\z"), F.lit(False)), "bad_flight_number")
        .when(bad_measure(), "bad_measure")
    )


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Rows failing a check, unchanged, with the first failed reason (repeats each listed)."""
    checked = records.select(*RECORD_COLUMNS, rejection_reason().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def passing_records(records: DataFrame) -> DataFrame:
    return records.where(rejection_reason().isNull()).select(*RECORD_COLUMNS)


def write_quarantine(records: DataFrame, output: str) -> DataFrame:
    """Write passing rows, cleaned, to ``output``/clean and failing rows with their reason to ``output``/quarantine.

    Both are Parquet.  ``output`` is a new folder for each run, so a run that is repeated never adds rows
    twice.  Returns the quarantined rows as written.
    """
    clean_flights(passing_records(records)).write.parquet(f"{output}/clean")
    failing = quarantine_bad_records(records)
    failing.write.parquet(f"{output}/quarantine")
    return records.sparkSession.read.schema(failing.schema).parquet(f"{output}/quarantine")


def _unparsable(col: str) -> Column:
    if col == "FlightDate":
        return F.col(col).isNotNull() & bad_date(col)
    if col in MEASURES:
        return F.coalesce(~fx.is_decimal_text(col), F.lit(False))
    return F.lit(False)


def column_profile(records: DataFrame) -> DataFrame:
    """One row per delivered column: rows, nulls, exact distinct values, unparsable
    cells and the smallest and greatest value.

    Cells are unpivoted to (column, value) and counted per distinct value, so exact
    distinct counts need no per-column set in memory; text compares in code-point
    order and ``loaded_at`` as UTC time text.
    """
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), _unparsable(c).alias("bad"))
        for c in FILE_COLUMNS + ["source_file"]
    ]
    cells.append(
        F.struct(
            F.lit("loaded_at").alias("column_name"),
            fx.utc_text("loaded_at", fraction=True).alias("value"),
            F.lit(False).alias("bad"),
        )
    )
    per_value = (
        records.select(F.inline(F.array(*cells)))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad"))
    )
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).cast("bigint").alias("unparsable"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    names = records.sparkSession.createDataFrame([(c,) for c in RECORD_COLUMNS], "column_name string")
    clip = F.col("column_name") == "loaded_at"
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce("unparsable", F.lit(0)).alias("unparsable"),
        F.when(clip, F.substring("min_value", 1, 19)).otherwise(F.col("min_value")).alias("min_value"),
        F.when(clip, F.substring("max_value", 1, 19)).otherwise(F.col("max_value")).alias("max_value"),
    )


def delivery_lag_report(flights: DataFrame) -> DataFrame:
    """Per delivered file: rows, first and last flight day, load time and whole days of lag
    from the end of the last day (UTC midnight), and whether it is a revision file."""
    per_file = flights.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("flight_date").alias("first_day"),
        F.max("flight_date").alias("last_day"),
        F.max("loaded_at").alias("loaded_at"),
    )
    day_end = (F.unix_date("last_day") + 1).cast("bigint") * 86400
    lag = F.floor((F.unix_seconds("loaded_at") - day_end) / 86400).cast("int")
    return per_file.select(
        "source_file",
        "rows",
        "first_day",
        "last_day",
        "loaded_at",
        F.when(F.col("last_day").isNotNull(), lag).alias("lag_days"),
        F.col("source_file").endswith("_rev1.csv").alias("revision"),
    )


def cancelled_flight_list(flights: DataFrame) -> DataFrame:
    """Every row cancelled exactly 1, with its reason code and delivering file."""
    return flights.where(F.col("cancelled") == 1).select(
        "flight_date", "airline", "flight_number", "origin", "dest", "cancellation_code", "source_file"
    )


def diverted_flight_list(flights: DataFrame) -> DataFrame:
    """Every row diverted exactly 1, with its route and delivering file."""
    return flights.where(F.col("diverted") == 1).select(
        "flight_date", "airline", "flight_number", "origin", "dest", "source_file"
    )


_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _bad_measure_sql() -> str:
    return " OR ".join(f"({c} IS NOT NULL AND NOT regexp_full_match({c}, {_DECIMAL}))" for c in VALIDATED_MEASURES)


_VALID_DATE_SQL = """(
  (regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(FlightDate, '%Y-%m-%d') IS NOT NULL)
  OR (regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(FlightDate, '%m/%d/%Y') IS NOT NULL))"""

_US_DATE_SQL = (
    "(regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "AND try_strptime(FlightDate, '%m/%d/%Y') IS NOT NULL)"
)


def _fractional_sql(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, {_DECIMAL}) AND regexp_matches({c}, '\\.[0-9]*[1-9]'), false)"


FILE_QUALITY_REPORT_SQL = f"""
SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce({_VALID_DATE_SQL}, false)) AS bad_date,
       count(*) FILTER (WHERE coalesce({_US_DATE_SQL}, false)) AS us_dates,
       count(*) FILTER (WHERE Origin IS NULL OR Origin = '' OR Dest IS NULL OR Dest = '') AS missing_route,
       count(*) FILTER (WHERE {_bad_measure_sql()}) AS bad_measure,
       count(*) FILTER (WHERE {_fractional_sql('DepDelay')} OR {_fractional_sql('ArrDelay')}) AS fractional,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records d WHERE d.source_file = f.source_file))
         AS repeated
FROM flight_records f GROUP BY source_file
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT coalesce({_VALID_DATE_SQL}, false) THEN 'bad_date'
    WHEN Origin IS NULL OR Origin = '' THEN 'missing_origin'
    WHEN Dest IS NULL OR Dest = '' THEN 'missing_dest'
    WHEN Flight_Number_Reporting_Airline IS NULL
      OR NOT regexp_full_match(Flight_Number_Reporting_Airline, '[0-9]+') THEN 'bad_flight_number'
    WHEN {_bad_measure_sql()} THEN 'bad_measure'
  END AS reason
  FROM flight_records)
WHERE reason IS NOT NULL
"""

DELIVERY_LAG_REPORT_SQL = over_clean_flights("""
SELECT source_file, count(*) AS rows, min(flight_date) AS first_day, max(flight_date) AS last_day,
       max(loaded_at) AS loaded_at,
       CAST(floor((epoch(max(loaded_at)) - epoch(CAST(max(flight_date) + 1 AS TIMESTAMP))) / 86400) AS INTEGER)
         AS lag_days,
       ends_with(source_file, '_rev1.csv') AS revision
FROM flights GROUP BY source_file
""")

CANCELLED_FLIGHT_LIST_SQL = over_clean_flights("""
SELECT flight_date, airline, flight_number, origin, dest, cancellation_code, source_file
FROM flights WHERE cancelled = 1
""")

DIVERTED_FLIGHT_LIST_SQL = over_clean_flights("""
SELECT flight_date, airline, flight_number, origin, dest, source_file FROM flights WHERE diverted = 1
""")
