"""Directed routes (origin, dest as stored): delay rankings, shares and trends.

Route aggregates group by two low-cardinality codes, so partial aggregation on the
map side absorbs hub skew before the shuffle and the grouped result stays small
(bounded by the number of airport pairs, not by the number of flights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import functions as fx
from tarmac.sources.flights import over_clean_flights

ROUTE_KEYS = ["origin", "dest"]
# Worst first; ties by origin then dest, nulls last everywhere.
def route_order() -> list:
    return [F.desc_nulls_last("avg_arr_delay"), F.asc_nulls_last("origin"), F.asc_nulls_last("dest")]


def route_stats(flights: DataFrame) -> DataFrame:
    """Mean non-null arrival delay and row count of every directed route (null codes group)."""
    return flights.groupBy(*ROUTE_KEYS).agg(
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.count(F.lit(1)).alias("num_flights"),
    )


def top_delayed_routes(flights: DataFrame, min_flights: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` routes with more than ``min_flights`` rows and the worst mean arrival delay.

    Planned as one aggregate and a ``TakeOrderedAndProject``: each partition keeps its
    own top ``k`` before the single final merge.
    """
    return (
        route_stats(flights)
        .where(F.col("num_flights") > min_flights)
        .orderBy(*route_order())
        .limit(k)
    )


def busy_routes(flights: DataFrame, min_flights: int = 100) -> DataFrame:
    """All routes above ``min_flights`` rows, ranked worst first.

    The rank is a window over the route aggregate, whose size is bounded by the
    number of airport pairs.
    """
    ranked = route_stats(flights).where(F.col("num_flights") > min_flights)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*route_order())))


def rank_routes_within_origin(flights: DataFrame) -> DataFrame:
    """Every route with its rank among its origin's routes, worst mean delay first."""
    w = Window.partitionBy("origin").orderBy(F.desc_nulls_last("avg_arr_delay"), F.asc_nulls_last("dest"))
    return route_stats(flights).withColumn("rank", F.row_number().over(w))


def top_routes_per_month(flights: DataFrame, min_flights: int = 100, k: int = 10) -> DataFrame:
    """Per month of flight day, the ``k`` worst routes above ``min_flights`` rows that month."""
    monthly = (
        flights.where(F.col("flight_date").isNotNull())
        .groupBy(F.month("flight_date").alias("month"), *ROUTE_KEYS)
        .agg(F.avg("arr_delay").alias("avg_arr_delay"), F.count(F.lit(1)).alias("num_flights"))
        .where(F.col("num_flights") > min_flights)
    )
    w = Window.partitionBy("month").orderBy(*route_order())
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", "rank", "origin", "dest", "avg_arr_delay", "num_flights")
    )


def top_routes_display(flights: DataFrame, min_flights: int = 100, k: int = 10) -> DataFrame:
    """The worst-routes panel as display rows: the mean written '8.5 min'."""
    return top_delayed_routes(flights, min_flights, k).select(
        "origin",
        "dest",
        fx.minutes_text("avg_arr_delay", 1).alias("avg_arr_delay_text"),
        "num_flights",
    )


def cancellation_rate_by_route(flights: DataFrame) -> DataFrame:
    cancelled = F.count(F.when(F.col("cancelled") == 1, 1))
    return flights.groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("total_flights"),
        cancelled.alias("cancelled_flights"),
        (cancelled / F.count(F.lit(1))).alias("cancel_rate"),
    )


def diverted_by_route(flights: DataFrame) -> DataFrame:
    """Routes with at least one diverted flight, with their diversion rate."""
    diverted = F.count(F.when(F.col("diverted") == 1, 1))
    return (
        flights.groupBy(*ROUTE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            diverted.alias("diverted_flights"),
            (diverted / F.count(F.lit(1))).alias("diverted_rate"),
        )
        .where(F.col("diverted_flights") > 0)
    )


def airline_route_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of the rows of each route.

    The route total is a window over the (route, carrier) aggregate, not over flights.
    """
    per_airline = flights.groupBy(*ROUTE_KEYS, "airline").agg(F.count(F.lit(1)).alias("flights"))
    route_total = F.sum("flights").over(Window.partitionBy(*ROUTE_KEYS))
    return per_airline.select(
        *ROUTE_KEYS,
        "airline",
        "flights",
        route_total.alias("route_flights"),
        (F.col("flights") / route_total).alias("share"),
    )


def worst_flight_numbers(flights: DataFrame, min_flights: int = 50, k: int = 20) -> DataFrame:
    """The ``k`` (carrier, flight number) pairs above ``min_flights`` rows with the worst mean delay."""
    return (
        flights.where(F.col("flight_number").isNotNull())
        .groupBy("airline", "flight_number")
        .agg(F.avg("arr_delay").alias("avg_arr_delay"), F.count(F.lit(1)).alias("num_flights"))
        .where(F.col("num_flights") > min_flights)
        .orderBy(F.desc_nulls_last("avg_arr_delay"), F.asc_nulls_last("airline"), F.asc_nulls_last("flight_number"))
        .limit(k)
    )


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Least-squares slope of monthly mean arrival delay against month number, per route."""
    monthly = (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy(*ROUTE_KEYS, F.month("flight_date").alias("month"))
        .agg(F.avg("arr_delay").alias("mean_delay"))
        .where(F.col("mean_delay").isNotNull())
    )
    return (
        monthly.groupBy(*ROUTE_KEYS)
        .agg(
            F.count(F.lit(1)).cast("int").alias("months"),
            F.regr_slope("mean_delay", F.col("month").cast("double")).alias("slope"),
        )
        .where(F.col("months") >= 2)
    )


_ROUTE_STATS_BODY = """
SELECT origin, dest, avg(arr_delay) AS avg_arr_delay, count(*) AS num_flights
FROM flights GROUP BY origin, dest
"""

ROUTE_STATS_SQL = over_clean_flights(_ROUTE_STATS_BODY)

TOP_DELAYED_ROUTES_SQL = over_clean_flights(f"""
SELECT * FROM ({_ROUTE_STATS_BODY}) WHERE num_flights > 100
ORDER BY avg_arr_delay DESC NULLS LAST, origin ASC NULLS LAST, dest ASC NULLS LAST
LIMIT 10
""")

BUSY_ROUTES_SQL = over_clean_flights(f"""
SELECT *, CAST(row_number() OVER (ORDER BY avg_arr_delay DESC NULLS LAST,
       origin ASC NULLS LAST, dest ASC NULLS LAST) AS INTEGER) AS rank
FROM ({_ROUTE_STATS_BODY}) WHERE num_flights > 100
""")

RANK_ROUTES_WITHIN_ORIGIN_SQL = over_clean_flights(f"""
SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_arr_delay DESC NULLS LAST,
       dest ASC NULLS LAST) AS INTEGER) AS rank
FROM ({_ROUTE_STATS_BODY})
""")

TOP_ROUTES_PER_MONTH_SQL = over_clean_flights("""
SELECT month, rank, origin, dest, avg_arr_delay, num_flights FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY avg_arr_delay DESC NULLS LAST,
         origin ASC NULLS LAST, dest ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT CAST(month(flight_date) AS INTEGER) AS month, origin, dest,
               avg(arr_delay) AS avg_arr_delay, count(*) AS num_flights
        FROM flights WHERE flight_date IS NOT NULL GROUP BY 1, 2, 3)
  WHERE num_flights > 100)
WHERE rank <= 10
""")

TOP_ROUTES_DISPLAY_SQL = over_clean_flights(f"""
SELECT origin, dest, printf('%.1f', avg_arr_delay) || ' min' AS avg_arr_delay_text, num_flights
FROM ({_ROUTE_STATS_BODY}) WHERE num_flights > 100
ORDER BY avg_arr_delay DESC NULLS LAST, origin ASC NULLS LAST, dest ASC NULLS LAST
LIMIT 10
""")

CANCELLATION_RATE_BY_ROUTE_SQL = over_clean_flights("""
SELECT origin, dest, count(*) AS total_flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate
FROM flights GROUP BY origin, dest
""")

DIVERTED_BY_ROUTE_SQL = over_clean_flights("""
SELECT origin, dest, count(*) AS total_flights,
       count(*) FILTER (WHERE diverted = 1) AS diverted_flights,
       CAST(count(*) FILTER (WHERE diverted = 1) AS DOUBLE) / count(*) AS diverted_rate
FROM flights GROUP BY origin, dest
HAVING count(*) FILTER (WHERE diverted = 1) > 0
""")

AIRLINE_ROUTE_SHARE_SQL = over_clean_flights("""
SELECT origin, dest, airline, flights,
       CAST(sum(flights) OVER (PARTITION BY origin, dest) AS BIGINT) AS route_flights,
       flights / sum(flights) OVER (PARTITION BY origin, dest) AS share
FROM (SELECT origin, dest, airline, count(*) AS flights FROM flights GROUP BY 1, 2, 3)
""")

WORST_FLIGHT_NUMBERS_SQL = over_clean_flights("""
SELECT airline, flight_number, avg(arr_delay) AS avg_arr_delay, count(*) AS num_flights
FROM flights WHERE flight_number IS NOT NULL
GROUP BY airline, flight_number HAVING count(*) > 50
ORDER BY avg_arr_delay DESC NULLS LAST, airline ASC NULLS LAST, flight_number ASC NULLS LAST
LIMIT 20
""")

ROUTE_DELAY_TREND_SQL = over_clean_flights("""
SELECT origin, dest, CAST(count(*) AS INTEGER) AS months, regr_slope(mean_delay, month) AS slope
FROM (SELECT origin, dest, CAST(month(flight_date) AS DOUBLE) AS month, avg(arr_delay) AS mean_delay
      FROM flights
      WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
      GROUP BY 1, 2, 3)
WHERE mean_delay IS NOT NULL
GROUP BY origin, dest HAVING count(*) >= 2
""")
