"""Journeys with one change of planes on the same day, over the latest version of each flight.

Both jobs take :func:`tarmac.operators.versions.current_flights` with the scheduled times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import functions as fx
from tarmac.operators.rotations import hhmm_minutes_sql
from tarmac.operators.versions import LATEST_ROWS
from tarmac.sources.flights import over_clean_flights

MIN_LAYOVER, MAX_LAYOVER = 45, 240


def scheduled_legs(flights: DataFrame) -> DataFrame:
    """Legs with readable times that arrive on their day; an arrival at 2400 is the end of the day."""
    arrival = F.when(F.col("crs_arr_time") == "2400", 1440).otherwise(fx.hhmm_minutes("crs_arr_time"))
    legs = flights.withColumns(
        {"dest": F.upper(F.trim("dest")), "dep": fx.hhmm_minutes("crs_dep_time"), "arr": arrival}
    )
    return legs.where("dest != '' AND arr >= dep")


def missed_connections(flights: DataFrame, min_transfer: int = 30) -> DataFrame:
    """Per connecting airport, planned connections and those that delays or lost flights broke.

    The legs that meet at an airport in a month are sorted, and each arrival counts the departures that it can wait for
    and those that it really catches, so the work grows with the legs and not with their pairs.
    """
    cancelled, diverted = F.expr("cancelled <=> 1"), F.expr("diverted <=> 1")
    arrived = F.when(~(cancelled | diverted), F.col("arr").cast("long") + F.coalesce("arr_delay", F.lit(0)))
    departed = F.when(~cancelled, F.col("dep").cast("long") + F.coalesce("dep_delay", F.lit(0)))
    ends = [
        F.struct(F.col(via).alias("via"), F.col(end).alias("end"), F.col(minute).alias("minute"), moved.alias("moved"), F.lit(arrives).alias("arrives"))
        for via, end, minute, moved, arrives in (("dest", "origin", "arr", arrived, True), ("origin", "dest", "dep", departed, False))
    ]
    meeting = scheduled_legs(flights).select(
        F.trunc("flight_date", "month").alias("month"), F.dayofmonth("flight_date").alias("day"), F.inline(F.array(*ends))
    )

    def count(key: tuple[pa.Scalar, ...], legs: pa.Table) -> pa.Table:
        connections, made = _count_made(legs, min_transfer)
        return pa.table({"via": pa.repeat(key[0], 1), "connections": [connections], "missed": [connections - made]})

    counted = meeting.groupBy("via", "month").applyInArrow(count, "via string, connections long, missed long")
    total = counted.groupBy("via").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    return total.where("connections > 0").withColumn("missed_rate", F.col("missed") / F.col("connections"))


def _count_made(legs: pa.Table, min_transfer: int) -> tuple[int, int]:
    """Connections planned at one airport in one month, and those made; none returns to where it began."""
    arrives = legs["arrives"].to_numpy()
    if arrives.all() or not arrives.any():
        return 0, 0
    # No layover reaches the next day's minutes, and no day the next airport's.
    time = legs["day"].to_numpy().astype(np.int64) * 2_000 + legs["minute"].to_numpy()
    end = legs["end"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64) * 100_000
    moved = legs["moved"].combine_chunks()
    lost, moved = moved.is_null().to_numpy(zero_copy_only=False), moved.fill_null(0).to_numpy()
    needed, departed = moved[arrives] + min_transfer, moved[~arrives]
    early, late = min(needed.min(), departed.min()) - 1, max(needed.max(), departed.max()) + 1
    needed = np.where(lost[arrives], late, needed)
    departed = np.where(lost[~arrives], early, departed)

    def count(time: np.ndarray) -> np.ndarray:
        order = np.argsort(time[~arrives], kind="stable")
        departures = time[~arrives][order]
        begin = np.searchsorted(departures, time[arrives] + MIN_LAYOVER)
        stop = np.searchsorted(departures, time[arrives] + MAX_LAYOVER, side="right")
        made = _at_least(departed[order] - early, begin, stop, needed - early)
        return np.array([(stop - begin).sum(), made.sum()])

    connections, made = count(time) - count(time + end)
    return int(connections), int(made)


def _at_least(values: np.ndarray, begin: np.ndarray, stop: np.ndarray, least: np.ndarray) -> np.ndarray:
    """How many of ``values[begin:stop]`` are ``least`` or more, for many ranges at once; no number is negative.

    Goes through the binary digits from the highest.  Values are dealt by their digit, zeros first, and each range
    follows those that agree with its bound so far.
    """
    found = np.zeros(len(begin), np.int64)
    for digit in reversed(range(int(max(values.max(), least.max())).bit_length())):
        one = (values >> digit & 1).astype(bool)
        ones = np.concatenate([[0], one.cumsum()])
        asks = (least >> digit & 1).astype(bool)
        ones_begin, ones_stop = ones[begin], ones[stop]
        found += np.where(asks, 0, ones_stop - ones_begin)
        zeros = len(values) - ones[-1]
        begin = np.where(asks, zeros + ones_begin, begin - ones_begin)
        stop = np.where(asks, zeros + ones_stop, stop - ones_stop)
        values = np.concatenate([values[~one], values[one]])
    return found + stop - begin


def search_journey_options(searches: DataFrame, flights: DataFrame) -> DataFrame:
    """Per search from one airport to another: direct flights, one-stop journeys and the shortest time.

    Each day and pair of airports asked for is worked out once, however many forms ask for it.  A day's legs are sorted, and
    each leg from the first airport counts the onward legs that it can wait for, so pairs of legs never become rows.
    """
    journey = ["flight_date", "origin", "dest"]
    forms = searches.where("origin_input != '' AND dest_input != ''").select(
        "search_id",
        F.col("search_date").alias("flight_date"),
        F.upper("origin_input").alias("origin"),
        F.upper("dest_input").alias("dest"),
    )
    asked = forms.select(*journey).distinct()
    legs = scheduled_legs(flights.where("NOT (cancelled <=> 1)")).select(*journey, "dep", "arr")
    options = asked.groupBy("flight_date").cogroup(legs.groupBy("flight_date")).applyInArrow(
        _journey_options, "flight_date date, origin string, dest string, direct long, one_stop long, shortest_minutes int"
    )
    return forms.join(options, journey, "left").select(
        "search_id",
        F.coalesce("direct", F.lit(0)).alias("direct"),
        F.coalesce("one_stop", F.lit(0)).alias("one_stop"),
        "shortest_minutes",
    )


#: First legs that are looked up at once, to bound the memory of a busy day.
LEGS_AT_ONCE = 1_000_000
_NEVER = 1 << 20


def _journey_options(asked: pa.Table, legs: pa.Table) -> pa.Table:
    """The pairs of airports asked for on one day, with their direct flights, one-stop journeys and shortest time."""
    names = [*asked["origin"].chunks, *asked["dest"].chunks, *legs["origin"].chunks, *legs["dest"].chunks]
    codes = pa.chunked_array(names, pa.string()).combine_chunks().dictionary_encode()
    airports = len(codes.dictionary)
    ends = [len(asked), 2 * len(asked), 2 * len(asked) + len(legs)]
    start, goal, origin, dest = np.split(codes.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends)
    dep, arr = (legs[c].to_numpy().astype(np.int64) for c in ("dep", "arr"))

    # No layover reaches the next route's minutes.
    route = (dest * airports + origin) * 2_000
    order = np.argsort(route + dep)
    leaving, landing = (route + dep)[order], _Least(arr[order])
    routes, minutes = np.sort(route), (arr - dep)[np.lexsort((arr - dep, route))]
    begin, stop = (np.searchsorted(routes, (goal * airports + start) * 2_000, side) for side in ("left", "right"))
    direct, one_stop = stop - begin, np.zeros(len(asked), np.int64)
    shortest = np.full(len(asked), _NEVER)
    shortest[direct > 0] = minutes[begin[direct > 0]]

    by_origin = np.argsort(origin, kind="stable")
    begin, stop = (np.searchsorted(origin[by_origin], start, side) for side in ("left", "right"))
    changing = np.flatnonzero((stop > begin) & (start != goal))
    firsts = (stop - begin)[changing]
    for some in np.split(changing, np.flatnonzero(np.diff(firsts.cumsum() // LEGS_AT_ONCE)) + 1):
        if not len(some):
            continue
        count = (stop - begin)[some]
        places = count.cumsum() - count
        first = by_origin[np.arange(count.sum()) + np.repeat(begin[some] - places, count)]
        onward = (np.repeat(goal[some], count) * airports + dest[first]) * 2_000 + arr[first]
        earliest, latest = np.searchsorted(leaving, onward + MIN_LAYOVER), np.searchsorted(leaving, onward + MAX_LAYOVER, side="right")
        one_stop[some] = np.add.reduceat(latest - earliest, places)
        shortest[some] = np.minimum(shortest[some], np.minimum.reduceat(landing.between(earliest, latest) - dep[first], places))
    found = pa.array(shortest, pa.int32(), mask=direct + one_stop == 0)
    return asked.append_column("direct", pa.array(direct)).append_column("one_stop", pa.array(one_stop)).append_column("shortest_minutes", found)


class _Least:
    """Smallest of ``values[begin:stop]`` for many ranges at once, from the minima of all runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray) -> None:
        self.runs = [values]

    def between(self, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        least, length = np.full(len(begin), 2 * _NEVER), stop - begin
        for power in range(int(length.max(initial=0)).bit_length()):
            width = 1 << power
            if power == len(self.runs):
                self.runs.append(np.minimum(self.runs[-1][: -width // 2], self.runs[-1][width // 2 :]))
            fits = np.flatnonzero((length >= width) & (length < 2 * width))
            least[fits] = np.minimum(self.runs[power][begin[fits]], self.runs[power][stop[fits] - width])
        return least


_LEGS_SQL = f"""
SELECT * FROM (
  SELECT * REPLACE (upper(trim(dest)) AS dest), {hhmm_minutes_sql('crs_dep_time')} AS dep,
         CASE WHEN crs_arr_time = '2400' THEN 1440 ELSE {hhmm_minutes_sql('crs_arr_time')} END AS arr
  FROM ({LATEST_ROWS}))
WHERE dest <> '' AND arr >= dep
"""
_PAIRS_SQL = "a.flight_date = b.flight_date AND a.dest = b.origin AND b.dest <> a.origin AND b.dep - a.arr BETWEEN 45 AND 240"

MISSED_CONNECTIONS_SQL = over_clean_flights(f"""
WITH legs AS ({_LEGS_SQL})
SELECT via, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_rate
FROM (SELECT a.dest AS via, coalesce(a.cancelled = 1, false) OR coalesce(b.cancelled = 1, false)
             OR coalesce(a.diverted = 1, false)
             OR b.dep - a.arr + coalesce(b.dep_delay, 0) - coalesce(a.arr_delay, 0) < 30 AS missed
      FROM legs a JOIN legs b ON {_PAIRS_SQL})
GROUP BY via
""")

SEARCH_JOURNEY_OPTIONS_SQL = over_clean_flights(f"""
WITH legs AS (SELECT * FROM ({_LEGS_SQL}) WHERE cancelled IS DISTINCT FROM 1),
journeys AS (
  SELECT flight_date, origin, dest, 1 AS direct, 0 AS one_stop, arr - dep AS minutes FROM legs
  UNION ALL
  SELECT a.flight_date, a.origin, b.dest, 0, 1, b.arr - a.dep FROM legs a JOIN legs b ON {_PAIRS_SQL})
SELECT search_id, CAST(coalesce(sum(direct), 0) AS BIGINT) AS direct,
       CAST(coalesce(sum(one_stop), 0) AS BIGINT) AS one_stop, min(minutes) AS shortest_minutes
FROM flight_searches LEFT JOIN journeys
  ON flight_date = search_date AND origin = upper(origin_input) AND dest = upper(dest_input)
WHERE origin_input <> '' AND dest_input <> '' GROUP BY search_id
""")
