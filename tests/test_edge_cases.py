"""Hand-built inputs: the folder reader, the cleaning rule and the search semantics."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from tarmac.operators import causes, kpis, routes, traffic
from tarmac.schema import FILE_COLUMNS
from tarmac.sources.flights import clean_flights, read_flight_files

# A small delivery made up for the test: two CSV files with the same header plus a
# stray HTML page; dirty cells include fractions, NA, zero padding and lower case.
HEADER = ",".join(FILE_COLUMNS)
FILE_A = [
    "2013-01-01,XA,,0012,AAA,BBB,0900,,25.00,1100,,30.00,0.00,,0.00,500.00,10.00,0.00,5.00,,15.00",
    "2013-01-01,XA,,13,AAA,BBB,0900,,-2.00,1100,,-10.90,0.00,,0.00,500.00,,,,,",
    "2013-01-01,XB,,12,AAA,BBB,0900,,,1100,,,1.00,A,0.00,500.00,,,,,",
    "01/02/2013,XB,,40,BBB,AAA,0900,,50.00,1100,,60.70,0.00,,0.00,500.00,20.00,40.00,,,0.00",
]
FILE_B = [
    "2013-01-02,XA,,41,BBB,AAA,0900,,0.00,1100,,NA,0.00,,1.00,500.00,,,,,",
    "2013-01-02,XC,,7,CCC,AAA,0900,,,1100,,,1.00,B,0.00,900.00,,,,,",
    "2013-01-01,XC,,8,aaa,BBB,0900,,3.00,1100,,5.00,,,,500.00,,,,,",
    "2014-01-01,XA,,9,,BBB,0900,,1.00,1100,,5.00,0.00,,0.00,300.00,,,,,",
]


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    (folder / "part_a.csv").write_text("\n".join([HEADER] + FILE_A) + "\n")
    (folder / "part_b.csv").write_text("\n".join([HEADER] + FILE_B) + "\n")
    (folder / "readme.html").write_text("<html><body>not a flight file</body></html>\n")
    return str(folder)


@pytest.fixture(scope="module")
def flights(spark, delivery):
    return clean_flights(read_flight_files(spark, delivery), extra=True).cache()


def test_folder_reader_ignores_other_files(flights):
    assert flights.count() == 8
    assert all(r.source_file.endswith(".csv") for r in flights.select("source_file").collect())


def test_cleaning_rule(flights):
    rows = {(r.airline, r.flight_number): r for r in flights.collect()}
    assert rows[("XA", 12)].arr_delay == 30
    assert rows[("XA", 13)].arr_delay == -10
    assert rows[("XB", 40)].arr_delay == 60 and rows[("XB", 40)].flight_date == dt.date(2013, 1, 2)
    assert rows[("XA", 41)].arr_delay is None
    assert rows[("XC", 8)].cancelled is None


def test_header_mismatch_fails(spark, tmp_path):
    cols = FILE_COLUMNS[:]
    cols[4], cols[5] = cols[5], cols[4]
    (tmp_path / "swapped.csv").write_text(",".join(cols) + "\n" + FILE_A[0] + "\n")
    with pytest.raises(Exception):
        read_flight_files(spark, str(tmp_path)).collect()


def test_missing_folder_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_flight_files(spark, str(tmp_path / "absent"))


def test_headline_figures(flights):
    row = kpis.kpi_summary(flights).first()
    assert (row.total_flights, row.cancelled_flights) == (8, 2)
    assert row.avg_arr_delay == pytest.approx(18.0)


def test_empty_input(spark, flights):
    empty = flights.where("false")
    row = kpis.kpi_summary(empty).first()
    assert (row.total_flights, row.cancelled_flights, row.avg_arr_delay) == (0, 0, None)
    assert [r.avg_minutes for r in causes.delay_causes(empty).collect()] == [None] * 5


def test_routes_direction_threshold_and_order(flights):
    got = [tuple(r) for r in routes.top_delayed_routes(flights, min_flights=0).collect()]
    assert got == [
        ("BBB", "AAA", 60.0, 2),
        ("AAA", "BBB", 10.0, 3),
        ("aaa", "BBB", 5.0, 1),
        (None, "BBB", 5.0, 1),
        ("CCC", "AAA", None, 1),
    ]
    assert [tuple(r) for r in routes.top_delayed_routes(flights, min_flights=2).collect()] == [("AAA", "BBB", 10.0, 3)]


def test_causes(flights):
    got = [(r.cause, r.avg_minutes) for r in causes.delay_causes(flights).collect()]
    assert got == [("carrier", 15.0), ("weather", 20.0), ("nas", 5.0), ("security", None), ("late_aircraft", 7.5)]


def test_traffic_inner_join(spark, flights):
    lookup = spark.createDataFrame(
        [("AAA", 1.0, 2.0), ("BBB", 3.0, 4.0), ("DDD", 5.0, 6.0)], "iata_code string, latitude double, longitude double"
    )
    got = sorted((r.origin, r.departures) for r in traffic.airport_traffic(flights, lookup).collect())
    assert got == [("AAA", 3), ("BBB", 2)]
