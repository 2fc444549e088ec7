"""Airport traffic: departures per origin, the coordinates lookup, map markers, distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as fx
from tarmac.session import broadcast_if_small
from tarmac.sources.flights import over_clean_flights

# The lookup is a small dimension (hundreds of rows); joins broadcast it after a size check.
LOOKUP_BROADCAST_ROWS = 100_000


def departures_by_origin(flights: DataFrame) -> DataFrame:
    """Rows per origin code as stored, null and unlisted codes included."""
    return flights.groupBy("origin").agg(F.count(F.lit(1)).alias("departures"))


def _with_coordinates(counts: DataFrame, airports: DataFrame) -> DataFrame:
    # Aggregate before the join; an exact, case-sensitive inner match on the code drops
    # unlisted and null origins, and a code listed twice yields two rows.
    lookup = broadcast_if_small(airports, LOOKUP_BROADCAST_ROWS)
    return counts.join(lookup, counts["origin"] == lookup["iata_code"], "inner").drop("iata_code")


def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures per listed origin with its coordinates and a marker radius (= departures)."""
    return _with_coordinates(departures_by_origin(flights), airports).select(
        "origin", "departures", "latitude", "longitude", F.col("departures").alias("radius")
    )


def airport_map_markers(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Map markers: position, radius and a 'CODE: n departures' label."""
    return airport_traffic(flights, airports).select(
        "origin", "latitude", "longitude", "radius", fx.marker_label("origin", "departures").alias("label")
    )


def airport_traffic_by_month(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Monthly departures per listed origin with coordinates, for an animated map."""
    counts = (
        flights.where(F.col("flight_date").isNotNull())
        .groupBy(F.month("flight_date").alias("month"), "origin")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    return _with_coordinates(counts, airports).select("month", "origin", "departures", "latitude", "longitude")


def airports_without_coordinates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes flown (as origin or dest) that the lookup does not list, with their traffic."""
    dep = flights.where(F.col("origin").isNotNull()).groupBy(F.col("origin").alias("code")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    arr = flights.where(F.col("dest").isNotNull()).groupBy(F.col("dest").alias("code")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    used = dep.join(arr, "code", "full_outer")
    lookup = broadcast_if_small(airports.select("iata_code"), LOOKUP_BROADCAST_ROWS)
    return used.join(lookup, used["code"] == lookup["iata_code"], "left_anti").select(
        "code",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    )


def lookup_airports_without_flights(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Lookup rows whose code no flight uses as origin or dest (duplicates kept)."""
    used = (
        flights.select(F.explode(F.array("origin", "dest")).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    return airports.join(used, airports["iata_code"] == used["code"], "left_anti")


def route_distance_check(flights: DataFrame, airports: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Reported route miles against the great-circle distance of the route's airports.

    ``reported_miles`` is the route's most frequent non-null distance (smallest on
    ties); routes whose code is missing from the lookup or listed twice are left out.
    """
    routes = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    all_routes = routes.select("origin", "dest").distinct()
    per_value = routes.where(F.col("distance").isNotNull()).groupBy("origin", "dest", "distance").agg(
        F.count(F.lit(1)).alias("n")
    )
    mode = per_value.groupBy("origin", "dest").agg(
        F.max(F.struct("n", (-F.col("distance")).alias("neg"))).alias("best")
    ).select("origin", "dest", (-F.col("best.neg")).cast("int").alias("reported_miles"))
    unique = (
        airports.groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("n"), F.first("latitude").alias("lat"), F.first("longitude").alias("lon"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    o = broadcast_if_small(unique, LOOKUP_BROADCAST_ROWS).alias("o")
    d = broadcast_if_small(unique, LOOKUP_BROADCAST_ROWS).alias("d")
    gc = fx.haversine_miles(F.col("o.lat"), F.col("o.lon"), F.col("d.lat"), F.col("d.lon"))
    joined = (
        all_routes.join(o, all_routes["origin"] == F.col("o.iata_code"))
        .join(d, all_routes["dest"] == F.col("d.iata_code"))
        .select("origin", "dest", gc.alias("great_circle_miles"))
        .join(mode, ["origin", "dest"], "left")
    )
    return joined.select(
        "origin",
        "dest",
        "reported_miles",
        "great_circle_miles",
        F.when(
            F.col("reported_miles").isNotNull(),
            F.abs(F.col("reported_miles") - F.col("great_circle_miles")) > tolerance * F.col("great_circle_miles"),
        ).alias("flagged"),
    )


DEPARTURES_BY_ORIGIN_SQL = over_clean_flights("SELECT origin, count(*) AS departures FROM flights GROUP BY origin")

_TRAFFIC_BODY = """
SELECT t.origin, t.departures, a.LATITUDE AS latitude, a.LONGITUDE AS longitude
FROM (SELECT origin, count(*) AS departures FROM flights GROUP BY origin) t
JOIN airport_points a ON t.origin = a.IATA_CODE
"""

AIRPORT_TRAFFIC_SQL = over_clean_flights(
    f"SELECT origin, departures, latitude, longitude, departures AS radius FROM ({_TRAFFIC_BODY})"
)

AIRPORT_MAP_MARKERS_SQL = over_clean_flights(
    "SELECT origin, latitude, longitude, departures AS radius, "
    f"origin || ': ' || CAST(departures AS VARCHAR) || ' departures' AS label FROM ({_TRAFFIC_BODY})"
)

AIRPORT_TRAFFIC_BY_MONTH_SQL = over_clean_flights("""
SELECT t.month, t.origin, t.departures, a.LATITUDE AS latitude, a.LONGITUDE AS longitude
FROM (SELECT CAST(month(flight_date) AS INTEGER) AS month, origin, count(*) AS departures
      FROM flights WHERE flight_date IS NOT NULL GROUP BY 1, 2) t
JOIN airport_points a ON t.origin = a.IATA_CODE
""")

AIRPORTS_WITHOUT_COORDINATES_SQL = over_clean_flights("""
SELECT code, count(*) FILTER (WHERE side = 'o') AS departures, count(*) FILTER (WHERE side = 'd') AS arrivals
FROM (SELECT origin AS code, 'o' AS side FROM flights UNION ALL SELECT dest, 'd' FROM flights)
WHERE code IS NOT NULL AND code NOT IN (SELECT IATA_CODE FROM airport_points)
GROUP BY code
""")

LOOKUP_AIRPORTS_WITHOUT_FLIGHTS_SQL = """
SELECT IATA_CODE AS iata_code, LATITUDE AS latitude, LONGITUDE AS longitude
FROM airport_points
WHERE IATA_CODE NOT IN (SELECT Origin FROM flight_records WHERE Origin IS NOT NULL
                        UNION SELECT Dest FROM flight_records WHERE Dest IS NOT NULL)
"""

ROUTE_DISTANCE_CHECK_SQL = over_clean_flights("""
WITH uniq AS (
  SELECT IATA_CODE AS code, any_value(LATITUDE) AS lat, any_value(LONGITUDE) AS lon
  FROM airport_points GROUP BY IATA_CODE HAVING count(*) = 1
), routes AS (
  SELECT DISTINCT origin, dest FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
), modes AS (
  SELECT origin, dest, arg_max(distance, n * 100000000 - distance) AS reported_miles FROM (
    SELECT origin, dest, distance, count(*) AS n FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY 1, 2
), g AS (
  SELECT r.origin, r.dest,
         2 * 3958.8 * asin(sqrt(pow(sin((radians(d.lat) - radians(o.lat)) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lon) - radians(o.lon)) / 2), 2)))
           AS great_circle_miles
  FROM routes r JOIN uniq o ON r.origin = o.code JOIN uniq d ON r.dest = d.code
)
SELECT g.origin, g.dest, m.reported_miles, g.great_circle_miles,
       CASE WHEN m.reported_miles IS NOT NULL
            THEN abs(m.reported_miles - g.great_circle_miles) > 0.1 * g.great_circle_miles END AS flagged
FROM g LEFT JOIN modes m ON g.origin = m.origin AND g.dest = m.dest
""")
