"""Jobs over gate and runway times that the aircraft report themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.versions import FLIGHT_KEY, LATEST_ROWS
from tarmac.sources.flights import over_clean_flights

ACTUAL_MINUTES = "taxi_out + air_minutes + taxi_in"
HOUR = 3_600_000_000


def route_schedule_padding(times: DataFrame) -> DataFrame:
    """Per route, mean scheduled and actual gate-to-gate minutes of flights with complete times."""
    actual = times.withColumn("actual", F.expr(ACTUAL_MINUTES)).where("actual IS NOT NULL")
    scheduled, flown = F.avg("scheduled_minutes"), F.avg("actual")
    return actual.groupBy("origin", "dest").agg(
        F.count("*").alias("flights"),
        scheduled.alias("avg_scheduled_minutes"),
        flown.alias("avg_actual_minutes"),
        (scheduled - flown).alias("padding_minutes"),
    )


def taxi_out_queue(times: DataFrame) -> DataFrame:
    """Per airport, how many others are taxiing out when a flight leaves its gate.

    Those are all that left the gate so far less all that took off.  Both are summed up per
    airport and hour first, so no task sums up a whole airport flight by flight.
    """
    left = F.unix_micros("out_at")
    taxiing = times.where("out_at IS NOT NULL AND taxi_out > 0")
    moves = F.array(
        F.struct(left.alias("at"), F.lit(1).alias("step"), F.col("taxi_out").alias("taxi_out")),
        F.struct((left + F.col("taxi_out").cast("long") * 60_000_000).alias("at"), F.lit(-1).alias("step"), F.lit(None).cast("int").alias("taxi_out")),
    )
    moments = (
        taxiing.select("origin", F.inline(moves))
        .groupBy("origin", F.floor(F.col("at") / HOUR).alias("hour"), "at")
        .agg(F.sum("step").alias("change"), F.count("taxi_out").alias("leaving"), F.sum("taxi_out").alias("minutes"))
    )
    earlier = Window.partitionBy("origin").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("origin", "hour").agg(F.sum("change").alias("change")).select(
        "origin", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    so_far = Window.partitionBy("origin", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    others = F.col("before") + F.col("within") - 1
    return (
        moments.withColumn("within", F.sum("change").over(so_far))
        .where("leaving > 0")
        .join(before, ["origin", "hour"])
        .groupBy("origin")
        .agg(
            F.sum("leaving").alias("departures"),
            (F.sum("minutes") / F.sum("leaving")).alias("avg_taxi_out"),
            (F.sum(others * F.col("leaving")) / F.sum("leaving")).alias("avg_queue"),
            F.max(others).alias("max_queue"),
        )
    )


def reconcile_flight_sources(flights: DataFrame, times: DataFrame) -> DataFrame:
    """Per carrier, flights that only one source has and flights on which the two disagree.

    ``flights`` holds the latest version of each delivered flight.  Of several timed rows of one
    flight, that with the greatest movement id counts.
    """
    delivered = flights.select(
        *[F.col(c).cast("long").alias(c) if c == "flight_number" else c for c in FLIGHT_KEY],
        F.struct(F.expr("cancelled <=> 1").alias("cancelled"), (F.col("arr_delay") - F.col("dep_delay")).alias("gained")).alias("d"),
    )
    keyed = times.withColumns({c: F.upper(F.trim(c)) for c in ("airline", "origin")}).dropna(subset=FLIGHT_KEY)
    gained = F.expr(f"{ACTUAL_MINUTES} - scheduled_minutes").alias("gained")
    timed = keyed.where("airline != '' AND origin != ''").groupBy(*FLIGHT_KEY).agg(
        F.max(F.struct("movement_id", gained)).alias("t")
    )
    in_both = F.expr("d IS NOT NULL AND t IS NOT NULL")
    return delivered.join(timed, FLIGHT_KEY, "full").groupBy("airline").agg(
        F.count_if(in_both).alias("matched"),
        F.count_if(F.expr("t IS NULL AND NOT d.cancelled")).alias("only_delivered"),
        F.count_if(F.expr("d IS NULL")).alias("only_timed"),
        F.count_if(in_both & F.col("d.cancelled")).alias("cancelled_but_flown"),
        F.count_if(F.col("d.gained") != F.col("t.gained")).alias("different"),
    )


ROUTE_SCHEDULE_PADDING_SQL = """
SELECT origin, dest, count(*) AS flights, avg(scheduled_minutes) AS avg_scheduled_minutes,
       avg(taxi_out + air_minutes + taxi_in) AS avg_actual_minutes,
       avg(scheduled_minutes) - avg(taxi_out + air_minutes + taxi_in) AS padding_minutes
FROM block_times WHERE taxi_out + air_minutes + taxi_in IS NOT NULL GROUP BY origin, dest
"""

TAXI_OUT_QUEUE_SQL = """
WITH moving AS (SELECT *, out_at + to_minutes(taxi_out) AS off_at FROM block_times WHERE out_at IS NOT NULL AND taxi_out > 0),
queues AS (SELECT a.movement_id, a.origin, a.taxi_out, count(*) - 1 AS queue
           FROM moving a JOIN moving b ON a.origin = b.origin AND b.out_at <= a.out_at AND b.off_at > a.out_at
           GROUP BY ALL)
SELECT origin, count(*) AS departures, avg(taxi_out) AS avg_taxi_out, avg(queue) AS avg_queue, max(queue) AS max_queue
FROM queues GROUP BY origin
"""

RECONCILE_FLIGHT_SOURCES_SQL = over_clean_flights(f"""
WITH delivered AS (SELECT * EXCLUDE (delivered) FROM ({LATEST_ROWS})),
timed AS (SELECT * REPLACE (upper(trim(airline)) AS airline, upper(trim(origin)) AS origin) FROM block_times
          WHERE trim(airline) <> '' AND trim(origin) <> '' AND flight_date IS NOT NULL AND flight_number IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY flight_date, upper(trim(airline)), flight_number, upper(trim(origin))
                                     ORDER BY movement_id DESC) = 1)
SELECT coalesce(d.airline, t.airline) AS airline,
       count(*) FILTER (WHERE d.airline IS NOT NULL AND t.airline IS NOT NULL) AS matched,
       count(*) FILTER (WHERE t.airline IS NULL AND d.cancelled IS DISTINCT FROM 1) AS only_delivered,
       count(*) FILTER (WHERE d.airline IS NULL) AS only_timed,
       count(*) FILTER (WHERE t.airline IS NOT NULL AND d.cancelled = 1) AS cancelled_but_flown,
       count(*) FILTER (WHERE d.arr_delay - d.dep_delay <> t.taxi_out + t.air_minutes + t.taxi_in - t.scheduled_minutes) AS different
FROM delivered d FULL JOIN timed t
  ON d.flight_date = t.flight_date AND d.airline = t.airline AND d.flight_number = t.flight_number AND d.origin = t.origin
GROUP BY 1
""")
