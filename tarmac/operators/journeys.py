"""Journeys with any number of changes of planes on one day, over the latest version of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.connections import _LEGS_SQL, scheduled_legs
from tarmac.session import stage
from tarmac.sources.flights import over_clean_flights

MIN_TRANSFER = 45


def earliest_arrival_from_airport(flights: DataFrame, source: str | None = None, min_transfer: int = MIN_TRANSFER) -> DataFrame:
    """Per day, the earliest scheduled arrival at every airport that a journey from ``source`` reaches.

    Returns flight_date, airport, arrival (minutes after midnight) and the fewest legs with which that arrival is possible.
    The first leg may leave at any time, each further one ``min_transfer`` minutes or more after the arrival before it.
    ``source`` is the airport with the most departing legs by default.

    Each pass adds one leg to the journeys that the pass before improved.  An earlier arrival never rules out a later leg, so
    one row per day and airport is enough, however many flights there are.
    """
    legs = scheduled_legs(flights).where("NOT cancelled <=> 1").groupBy("flight_date", "origin", "dest", "dep")
    legs = stage(legs.agg(F.min("arr").alias("arr"), F.count(F.lit(1)).alias("flights")), "scheduled-legs")
    if source is None:
        busiest = legs.groupBy("origin").agg(F.sum("flights").alias("flights")).orderBy(F.desc("flights"), "origin").first()
        source = busiest.origin if busiest else ""
    onward = legs.where(F.col("dest") != source)

    def arrivals(taken: DataFrame, number: int) -> DataFrame:
        ends = taken.groupBy("flight_date", F.col("dest").alias("airport")).agg(F.min("arr").alias("arrival"))
        return ends.withColumn("legs", F.lit(number))

    number = 1
    reached = stage(arrivals(onward.where(F.col("origin") == source), number), "reached-airports")
    while not reached.where(F.col("legs") == number).isEmpty():
        improved = reached.where(F.col("legs") == number).select("flight_date", F.col("airport").alias("origin"), "arrival")
        caught = onward.join(improved, ["flight_date", "origin"]).where(F.col("dep") >= F.col("arrival") + min_transfer)
        number += 1
        best = reached.unionByName(arrivals(caught, number)).groupBy("flight_date", "airport").agg(F.min(F.struct("arrival", "legs")).alias("best"))
        reached = stage(best.select("flight_date", "airport", "best.*"), "reached-airports")
    return reached


EARLIEST_ARRIVAL_FROM_AIRPORT_SQL = over_clean_flights(f"""
SELECT flight_date, airport, min(arr) AS arrival, arg_min(legs, arr * 100 + legs) AS legs FROM (
  WITH RECURSIVE legs AS MATERIALIZED (SELECT flight_date, origin, dest, dep, arr FROM ({_LEGS_SQL}) WHERE cancelled IS DISTINCT FROM 1),
  source AS (SELECT origin AS home FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
  journeys AS (
    SELECT flight_date, dest AS airport, arr, 1 AS legs FROM legs, source WHERE origin = home AND dest <> home
    UNION
    SELECT l.flight_date, l.dest, l.arr, j.legs + 1
    FROM journeys j JOIN legs l ON l.flight_date = j.flight_date AND l.origin = j.airport AND l.dep >= j.arr + {MIN_TRANSFER}, source
    WHERE l.dest <> home)
  SELECT * FROM journeys)
GROUP BY flight_date, airport
""")
