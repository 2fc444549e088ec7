"""Day-level views per airport: rolling means, anomalous days, the worst day.

Each first aggregates flights to (airport, day) -- a table bounded by airports x
days, however many flights there are -- and only then applies windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.flights import over_clean_flights


def _origin_days(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("origin").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("origin", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("arr_delay").alias("arr_n"),
            F.sum("arr_delay").alias("arr_sum"),
            F.avg("arr_delay").alias("day_avg_arr_delay"),
            F.avg("dep_delay").alias("avg_dep_delay"),
        )
    )


def rolling_7day_delay_by_origin(flights: DataFrame, days: int = 7) -> DataFrame:
    """Per origin and flight day: rows and mean arrival delay over the ``days`` calendar days
    ending that day (a range window over day numbers, so gaps add nothing)."""
    w = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-(days - 1), 0)
    daily = _origin_days(flights)
    n = F.sum("arr_n").over(w)
    return daily.select(
        "origin",
        "flight_date",
        F.sum("flights").over(w).alias("window_flights"),
        F.when(n > 0, F.sum("arr_sum").over(w) / n).alias("rolling_avg_arr_delay"),
    )


def delay_anomaly_days(flights: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Airport days whose mean arrival delay exceeds the airport's mean day by ``sigmas``
    population standard deviations."""
    daily = _origin_days(flights).where(F.col("day_avg_arr_delay").isNotNull())
    w = Window.partitionBy("origin")
    scored = daily.select(
        "origin",
        "flight_date",
        "day_avg_arr_delay",
        F.avg("day_avg_arr_delay").over(w).alias("origin_mean"),
        F.stddev_pop("day_avg_arr_delay").over(w).alias("origin_stddev"),
    )
    return scored.where(
        (F.col("origin_stddev") > 0)
        & (F.col("day_avg_arr_delay") > F.col("origin_mean") + sigmas * F.col("origin_stddev"))
    )


def worst_day_per_airport(flights: DataFrame) -> DataFrame:
    """Per origin, the day with the highest mean departure delay (earliest on ties)."""
    daily = _origin_days(flights).where(F.col("avg_dep_delay").isNotNull())
    best = F.max(F.struct("avg_dep_delay", (-F.unix_date("flight_date")).alias("neg_day"), "flight_date", "flights"))
    return daily.groupBy("origin").agg(best.alias("b")).select(
        "origin",
        F.col("b.flight_date").alias("flight_date"),
        F.col("b.avg_dep_delay").alias("avg_dep_delay"),
        F.col("b.flights").alias("departures"),
    )


ROLLING_7DAY_DELAY_BY_ORIGIN_SQL = over_clean_flights("""
WITH daily AS (
  SELECT origin, flight_date, count(*) AS flights, count(arr_delay) AS arr_n, sum(arr_delay) AS arr_sum
  FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2)
SELECT a.origin, a.flight_date, sum(b.flights) AS window_flights,
       CASE WHEN sum(b.arr_n) > 0 THEN sum(b.arr_sum) / sum(b.arr_n) END AS rolling_avg_arr_delay
FROM daily a JOIN daily b ON a.origin = b.origin AND b.flight_date BETWEEN a.flight_date - 6 AND a.flight_date
GROUP BY 1, 2
""")

DELAY_ANOMALY_DAYS_SQL = over_clean_flights("""
WITH daily AS (
  SELECT origin, flight_date, avg(arr_delay) AS day_avg_arr_delay
  FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2
  HAVING avg(arr_delay) IS NOT NULL),
scored AS (
  SELECT *, avg(day_avg_arr_delay) OVER (PARTITION BY origin) AS origin_mean,
         stddev_pop(day_avg_arr_delay) OVER (PARTITION BY origin) AS origin_stddev
  FROM daily)
SELECT * FROM scored WHERE origin_stddev > 0 AND day_avg_arr_delay > origin_mean + 3 * origin_stddev
""")

WORST_DAY_PER_AIRPORT_SQL = over_clean_flights("""
SELECT origin, flight_date, avg_dep_delay, departures FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY avg_dep_delay DESC, flight_date ASC) AS rn
  FROM (SELECT origin, flight_date, avg(dep_delay) AS avg_dep_delay, count(*) AS departures
        FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2)
  WHERE avg_dep_delay IS NOT NULL)
WHERE rn = 1
""")
