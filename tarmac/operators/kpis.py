"""Headline figures: flights, cancellations and mean delays, overall and per slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import functions as fx
from tarmac.sources.flights import over_clean_flights


def _headline() -> list[Column]:
    # Repeated rows count; a null flag is not cancelled; the mean skips nulls only.
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("cancelled_flights"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    ]


def kpi_summary(flights: DataFrame) -> DataFrame:
    """One row: all rows, rows cancelled exactly 1, mean non-null arrival delay.

    A single global aggregate, so the three figures share one scan; empty input gives
    (0, 0, null).
    """
    return flights.agg(*_headline())


def kpi_by_day(flights: DataFrame) -> DataFrame:
    """Headline figures per flight day (a null day is its own row)."""
    return flights.groupBy("flight_date").agg(*_headline())


def kpi_by_month(flights: DataFrame) -> DataFrame:
    """Headline figures per calendar month of the flight day (null month its own row)."""
    return flights.groupBy(F.month("flight_date").alias("month")).agg(*_headline())


def kpi_by_airline(flights: DataFrame) -> DataFrame:
    """Per carrier as stored: flights, cancellations, their rate and mean delays."""
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("cancelled_flights"),
        (F.count(F.when(F.col("cancelled") == 1, 1)) / F.count(F.lit(1))).alias("cancel_rate"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def on_time_rate_by_airline(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Per carrier: flights with a known arrival delay and the share under ``threshold`` minutes."""
    measured = F.count("arr_delay")
    on_time = F.count(F.when(F.col("arr_delay") < threshold, 1))
    return flights.groupBy("airline").agg(
        measured.alias("measured"),
        on_time.alias("on_time"),
        F.when(measured > 0, on_time / measured).alias("on_time_rate"),
    )


CUBE_LEVELS = {0: "airline_month", 1: "airline", 2: "month", 3: "all"}


def kpi_cube_airline_month(flights: DataFrame) -> DataFrame:
    """Headline figures per (carrier, month), per carrier, per month and overall.

    One ``cube`` aggregate; ``grouping_id`` tells a rolled-up column from a real null group.
    """
    level = F.create_map(*[x for k, v in CUBE_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return (
        flights.withColumn("month", F.month("flight_date"))
        .cube("airline", "month")
        .agg(*_headline(), F.grouping_id().alias("_gid"))
        .select(
            level[F.col("_gid")].alias("level"),
            "airline",
            "month",
            "total_flights",
            "cancelled_flights",
            "avg_arr_delay",
        )
    )


def kpi_display_text(flights: DataFrame) -> DataFrame:
    """The headline figures as display text: '1,234,567' counts and a '5.34 min' mean."""
    return kpi_summary(flights).select(
        fx.thousands("total_flights").alias("total_text"),
        fx.thousands("cancelled_flights").alias("cancelled_text"),
        fx.minutes_text("avg_arr_delay", 2).alias("delay_text"),
    )


def delay_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    """Rows per ``width``-minute arrival-delay bucket (bucket start rounds down)."""
    bucket = (F.floor(F.col("arr_delay") / width) * width).cast("int")
    return (
        flights.where(F.col("arr_delay").isNotNull())
        .groupBy(bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def hourly_delay_profile(flights: DataFrame) -> DataFrame:
    """Departures, mean departure delay and cancellation rate per scheduled departure hour.

    Needs the scheduled times (``clean_flights(..., extra=True)``).
    """
    return flights.groupBy(fx.hhmm_hour("crs_dep_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        (F.count(F.when(F.col("cancelled") == 1, 1)) / F.count(F.lit(1))).alias("cancel_rate"),
    )


def median_delay_by_airline(flights: DataFrame) -> DataFrame:
    """Exact median arrival delay per carrier (mean of the two middle values for even counts).

    ``median`` keeps a value-to-frequency map per group, which merges across partial
    aggregates, so a carrier with a third of all rows still aggregates map-side.
    """
    return flights.groupBy("airline").agg(
        F.count("arr_delay").alias("measured"),
        F.median("arr_delay").cast("double").alias("median_arr_delay"),
    )


KPI_SUMMARY_SQL = over_clean_flights("""
SELECT count(*) AS total_flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       avg(arr_delay) AS avg_arr_delay
FROM flights
""")

KPI_BY_DAY_SQL = over_clean_flights("""
SELECT flight_date, count(*) AS total_flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       avg(arr_delay) AS avg_arr_delay
FROM flights GROUP BY flight_date
""")

KPI_BY_MONTH_SQL = over_clean_flights("""
SELECT CAST(month(flight_date) AS INTEGER) AS month, count(*) AS total_flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       avg(arr_delay) AS avg_arr_delay
FROM flights GROUP BY 1
""")

KPI_BY_AIRLINE_SQL = over_clean_flights("""
SELECT airline, count(*) AS total_flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM flights GROUP BY airline
""")

ON_TIME_RATE_BY_AIRLINE_SQL = over_clean_flights("""
SELECT airline, count(arr_delay) AS measured,
       count(*) FILTER (WHERE arr_delay < 15) AS on_time,
       CASE WHEN count(arr_delay) > 0
            THEN CAST(count(*) FILTER (WHERE arr_delay < 15) AS DOUBLE) / count(arr_delay) END AS on_time_rate
FROM flights GROUP BY airline
""")

KPI_CUBE_AIRLINE_MONTH_SQL = over_clean_flights("""
SELECT CASE grouping(airline, month) WHEN 0 THEN 'airline_month' WHEN 1 THEN 'airline'
            WHEN 2 THEN 'month' ELSE 'all' END AS level,
       airline, month, count(*) AS total_flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       avg(arr_delay) AS avg_arr_delay
FROM (SELECT *, CAST(month(flight_date) AS INTEGER) AS month FROM flights)
GROUP BY CUBE (airline, month)
""")

KPI_DISPLAY_TEXT_SQL = over_clean_flights("""
SELECT format('{:,}', count(*)) AS total_text,
       format('{:,}', count(*) FILTER (WHERE cancelled = 1)) AS cancelled_text,
       printf('%.2f', avg(arr_delay)) || ' min' AS delay_text
FROM flights
""")

DELAY_HISTOGRAM_SQL = over_clean_flights("""
SELECT CAST(floor(arr_delay / 15.0) * 15 AS INTEGER) AS bucket_start, count(*) AS flights
FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1
""")

HOURLY_DELAY_PROFILE_SQL = over_clean_flights("""
SELECT CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{3,4}')
            THEN CASE WHEN CAST(crs_dep_time AS INTEGER) // 100 = 24 THEN 0
                      ELSE CAST(CAST(crs_dep_time AS INTEGER) // 100 AS INTEGER) END END AS hour,
       count(*) AS departures, avg(dep_delay) AS avg_dep_delay,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate
FROM flights GROUP BY 1
""")

MEDIAN_DELAY_BY_AIRLINE_SQL = over_clean_flights("""
SELECT airline, count(arr_delay) AS measured,
       CAST(quantile_cont(arr_delay, 0.5) AS DOUBLE) AS median_arr_delay
FROM flights GROUP BY airline
""")


def departure_delay_by_origin(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Per origin: departures, mean departure delay and the share leaving ``threshold``+ minutes late."""
    measured = F.count("dep_delay")
    late = F.count(F.when(F.col("dep_delay") >= threshold, 1))
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.when(measured > 0, late / measured).alias("delayed_share"),
    )


def arrivals_by_dest(flights: DataFrame) -> DataFrame:
    """Per destination: arriving rows (cancelled included), mean arrival delay, diversions."""
    return flights.groupBy("dest").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.count(F.when(F.col("diverted") == 1, 1)).alias("diverted_flights"),
    )


def cancellation_codes(flights: DataFrame) -> DataFrame:
    """How cancelled rows split over the reason codes (null its own row).

    The share divides by the total over the (at most a handful of) code groups.
    """
    per_code = (
        flights.where(F.col("cancelled") == 1)
        .groupBy(F.col("cancellation_code"))
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )
    total = per_code.select(F.sum("cancelled_flights")).scalar()
    return per_code.select("cancellation_code", "cancelled_flights", (F.col("cancelled_flights") / total).alias("share"))


DEPARTURE_DELAY_BY_ORIGIN_SQL = over_clean_flights("""
SELECT origin, count(*) AS departures, avg(dep_delay) AS avg_dep_delay,
       CASE WHEN count(dep_delay) > 0
            THEN CAST(count(*) FILTER (WHERE dep_delay >= 15) AS DOUBLE) / count(dep_delay) END AS delayed_share
FROM flights GROUP BY origin
""")

ARRIVALS_BY_DEST_SQL = over_clean_flights("""
SELECT dest, count(*) AS arrivals, avg(arr_delay) AS avg_arr_delay,
       count(*) FILTER (WHERE diverted = 1) AS diverted_flights
FROM flights GROUP BY dest
""")

CANCELLATION_CODES_SQL = over_clean_flights("""
SELECT cancellation_code, count(*) AS cancelled_flights,
       count(*) / sum(count(*)) OVER () AS share
FROM flights WHERE cancelled = 1 GROUP BY cancellation_code
""")
