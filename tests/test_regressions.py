"""Cases that once gave wrong results: long route chains, odd text forms, panels, criteria."""

import datetime
import os

import pytest

from tarmac import functions as fx
from tarmac.operators import network
from tarmac.plans import jobs
from tarmac.schema import FILE_COLUMNS
from tarmac.session import new_folder
from tarmac.sources import flights as flight_source
from tarmac.sources.flights import SHUFFLE_SETTING, SPLIT_BYTES, SPLIT_SETTING, clean_flights, read_flight_files, read_flight_records


def test_a_long_chain_of_airports_is_one_component(spark):
    codes = [f"A{i:02d}" for i in range(14)]
    flights = spark.createDataFrame([(a, b, 0) for a, b in zip(codes, codes[1:])], "origin string, dest string, cancelled int")
    found = network.route_network_components(flights).collect()
    assert {(r.airport, r.component, r.component_size) for r in found} == {(c, "A00", 14) for c in codes}
    legs = network.min_legs_from_airport(flights, "A00").collect()
    assert {(r.airport, r.legs) for r in legs} == {(c, i) for i, c in enumerate(codes)}
    assert network.min_legs_from_airport(flights.limit(0)).count() == 0


def test_only_the_delivered_text_forms_are_read(spark):
    cells = ["2013-01-05", "01/05/2013", "+12013-01-05", "2013-1-5", "12\n", "12"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(fx.flight_date("c"), fx.flight_number("c")).collect()
    day = datetime.date(2013, 1, 5)
    assert [tuple(r) for r in rows] == [(day, None), (day, None), (None, None), (None, None), (None, None), (None, 12)]


def test_a_swapped_header_fails_every_read(spark):
    columns = list(FILE_COLUMNS)
    i, j = columns.index("Origin"), columns.index("Dest")
    columns[i], columns[j] = columns[j], columns[i]
    folder = new_folder(spark, "swapped")
    spark.createDataFrame([["1"] * len(columns)], columns).write.option("header", True).csv(folder)
    flights = clean_flights(read_flight_files(spark, folder))
    for read in (flights.count, flights.select("cancelled").collect):
        with pytest.raises(Exception, match="header|schema"):
            read()


def test_dashboard_delivers_all_panels(spark, sf001):
    output = new_folder(spark, "panels")
    jobs.dashboard_render_job(spark, sf001, output)
    for panel, job in {
        "kpis": jobs.kpi_summary_job,
        "top_routes": jobs.top_delayed_routes_job,
        "traffic": jobs.airport_traffic_job,
    }.items():
        assert spark.read.parquet(f"{output}/{panel}").count() == job(spark, sf001).count()
    assert spark.read.parquet(f"{output}/causes").count() == 5


def test_flight_records_are_read_in_small_splits(spark, sf001):
    before = spark.conf.get(SPLIT_SETTING, None)
    try:
        spark.conf.unset(SPLIT_SETTING)
        read_flight_records(spark, sf001)
        assert int(spark.conf.get(SPLIT_SETTING)) == SPLIT_BYTES
        spark.conf.set(SPLIT_SETTING, "1m")  # a session's own bound stays
        read_flight_records(spark, sf001)
        assert spark.conf.get(SPLIT_SETTING) == "1m"
    finally:
        spark.conf.unset(SPLIT_SETTING)
        if before is not None:
            spark.conf.set(SPLIT_SETTING, before)


def test_quarantine_writes_both_tables(spark, odd_dir):
    output = new_folder(spark, "checked")
    failing = jobs.quarantine_bad_records_job(spark, odd_dir, output).count()
    assert failing == spark.read.parquet(f"{output}/quarantine").count() > 0
    assert failing + spark.read.parquet(f"{output}/clean").count() == jobs.read_flight_records(spark, odd_dir).count()


def test_shuffles_get_more_partitions_with_larger_tables(spark, sf001, monkeypatch):
    before = spark.conf.get(SHUFFLE_SETTING, None)
    spark.conf.unset(SHUFFLE_SETTING)
    try:
        read_flight_records(spark, sf001)
        assert spark.conf.get(SHUFFLE_SETTING, None) is None  # the session's number is enough
        monkeypatch.setattr(flight_source, "SPLIT_BYTES", 10_000)
        read_flight_records(spark, sf001)
        raised = int(spark.conf.get(SHUFFLE_SETTING))
        assert raised > 4 * os.path.getsize(os.path.join(sf001, "flight_records.parquet")) // 10_000 > 8
        monkeypatch.setattr(flight_source, "SPLIT_BYTES", 100_000)
        read_flight_records(spark, sf001)
        assert int(spark.conf.get(SHUFFLE_SETTING)) == raised
    finally:
        spark.conf.unset(SHUFFLE_SETTING)
        if before is not None:
            spark.conf.set(SHUFFLE_SETTING, before)
