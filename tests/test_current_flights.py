"""Jobs over the latest version of each flight and over gate times, with results worked out by hand."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tarmac.operators import connections, gate_times, versions
from tarmac.schema import RECORD_COLUMNS, RECORD_SCHEMA


def delivered(spark, *rows):
    # Made-up rows: cells that a case does not name are null.
    base = {"FlightDate": "2013-01-05", "Reporting_Airline": "AA", "Flight_Number_Reporting_Airline": "1", "Origin": "AAA",
            "source_file": "f", "loaded_at": dt.datetime(2013, 2, 10)}
    return spark.createDataFrame([tuple((base | r).get(c) for c in RECORD_COLUMNS) for r in rows], RECORD_SCHEMA)


def test_ties_between_versions_go_to_the_greater_delivered_cells(spark):
    # As text "9.00" is greater than "10.00", and any text is greater than null.
    found = versions.latest_flight_version(delivered(spark, {"DepDelay": "10.00"}, {"DepDelay": "9.00"}, {"Origin": " "}, {}))
    assert [r.dep_delay for r in found.collect()] == [9]


def test_restatements_follow_a_correction(spark):
    march = {"loaded_at": dt.datetime(2013, 3, 1)}  # not yet known when March begins
    rows = delivered(spark, {"ArrDelay": "10.00"}, march | {"ArrDelay": "30.00"}, march | {"Origin": "BBB", "Cancelled": "1.00"})
    found = sorted(tuple(r) for r in versions.kpi_restatements(rows).collect())
    january = dt.date(2013, 1, 1)
    assert found == [(dt.date(2013, 3, 1), january, 1, 0, 10.0, 0), (dt.date(2013, 4, 1), january, 2, 1, 30.0, 1)]


def test_connections_break_by_delay_and_lost_flights(spark):
    def leg(number, origin, dest, dep, arr, **cells):
        return {"Flight_Number_Reporting_Airline": number, "Origin": origin, "Dest": dest, "CRSDepTime": dep, "CRSArrTime": arr} | cells

    rows = delivered(
        spark,
        leg("1", "AAA", "HUB", "0800", "0900", ArrDelay="31.00"),
        leg("2", "HUB", "BBB", "1000", "1100"),  # 29 minutes are left
        leg("3", "HUB", "BBB", "1001", "1030"),  # 30 minutes are left
        leg("4", "HUB", "CCC", "1100", "1200", Cancelled="1.00"),
        leg("5", "HUB", "AAA", "1100", "1200"),  # back to the start
    )
    flights = versions.current_flights(rows, extra=True)
    assert [tuple(r) for r in connections.missed_connections(flights).collect()] == [("HUB", 3, 2, 2 / 3)]
    day = dt.date(2013, 1, 5)
    searches = spark.createDataFrame(
        [(1, day, "aaa", "bbb"), (2, day, "AAA", "CCC"), (3, day, "hub", "BBB"), (4, day, "AAA", "")],
        "search_id long, search_date date, origin_input string, dest_input string",
    )
    found = sorted(tuple(r) for r in connections.search_journey_options(searches, flights).collect())
    assert found == [(1, 0, 2, 150), (2, 0, 0, None), (3, 2, 0, 29)]


def test_journey_options_of_a_busy_day_need_no_pairs_of_legs(spark, monkeypatch, capsys):
    # Made-up traffic: every minute from 06:00 a leg of 50 minutes to a hub, from 08:00 one of 30 or 90 minutes onwards.
    monkeypatch.setattr(connections, "LEGS_AT_ONCE", 70)
    minute = "lpad(string((m div 60) * 100 + m % 60), 4, '0')"
    flights = spark.range(600).selectExpr("id", "int(if(id < 300, 360 + id, 480 + id - 300)) AS dep").selectExpr(
        "DATE '2013-01-31' AS flight_date", "if(id < 300, if(id % 3 = 0, 'C', 'A'), 'HUB') AS origin", "if(id < 300, 'HUB', 'B') AS dest",
        "dep", "int(dep + if(id < 300, 50, if(id % 7 = 0, 30, 90))) AS arr", "0 AS cancelled",
    ).withColumns({f"crs_{end}_time": F.expr(minute.replace("m ", f"{end} ")) for end in ("dep", "arr")})
    legs = [(r.origin, r.dest, r.dep, r.arr) for r in flights.collect()]
    day = dt.date(2013, 1, 31)
    asked = [("A", "B"), ("C", "B"), ("A", "B"), ("B", "A"), ("HUB", "B"), ("A", "HUB"), ("A", "A")]
    searches = spark.createDataFrame(
        [(i, day, *pair) for i, pair in enumerate(asked)] + [(7, dt.date(2013, 2, 1), "A", "B")],
        "search_id long, search_date date, origin_input string, dest_input string",
    )
    result = connections.search_journey_options(searches, flights.drop("dep", "arr"))
    want = []
    for i, (origin, dest) in enumerate(asked):
        direct = [a[3] - a[2] for a in legs if a[:2] == (origin, dest)]
        stops = [b[3] - a[2] for a in legs if a[0] == origin for b in legs if b[:2] == (a[1], dest) and 45 <= b[2] - a[3] <= 240 and origin != dest]
        want.append((i, len(direct), len(stops), min(direct + stops, default=None)))
    result.explain()
    # Forms meet results, and nothing else is joined.
    assert len(re.findall(r"\b\w*(?:HashJoin|MergeJoin)\b", capsys.readouterr().out)) == 1
    assert sorted(tuple(r) for r in result.collect()) == [*want, (7, 0, 0, None)]


def test_missed_connections_at_a_busy_airport_need_no_pairs_of_legs(spark, capsys):
    # Made-up traffic: on one day 300 legs land at 08:00 with delays of 0 to 299 minutes, and 300 leave at 10:00 on time.
    flights = spark.range(600).selectExpr(
        "DATE '2013-01-31' AS flight_date", "if(id < 300, 'A', 'HUB') AS origin", "if(id < 300, 'HUB', if(id < 400, 'A', 'B')) AS dest",
        "if(id < 300, '0700', '1000') AS crs_dep_time", "if(id < 300, '0800', '1200') AS crs_arr_time",
        "0 AS cancelled", "0 AS diverted", "0 AS dep_delay", "if(id < 300, int(id), 0) AS arr_delay",
    )
    found = connections.missed_connections(flights)
    found.explain()
    assert "Join" not in capsys.readouterr().out
    # 200 departures don't go back to A; arrivals up to 90 minutes late leave the 30 minutes that are needed.
    assert [tuple(r)[:3] for r in found.collect()] == [("HUB", 300 * 200, 209 * 200)]


def test_queue_counts_flights_across_hours_and_at_the_same_moment(spark):
    def at(hour, minute):
        return dt.datetime(2013, 1, 5, hour, minute)

    rows = [("AAA", at(9, 50), 130), ("AAA", at(10, 0), 10), ("AAA", at(10, 0), 10), ("AAA", at(10, 10), 5), ("AAA", at(11, 59), 1), ("AAA", None, 5)]
    times = spark.createDataFrame(rows, "origin string, out_at timestamp, taxi_out int")
    # Queues: 0, 2, 2, 1 (both others took off at 10:10) and 1.
    assert [tuple(r) for r in gate_times.taxi_out_queue(times).collect()] == [("AAA", 5, 156 / 5, 6 / 5, 2)]
