"""Delivered CSV files: inferred types, one read for several queries, and the ledger of a stream.  All rows are made up."""

import datetime as dt
import gzip
import os

import pytest
from tarmac.schema import FILE_COLUMNS, RECORD_COLUMNS
from tarmac.sources.flights import inferred_flight_schema, read_flight_files

FLIGHT = {"FlightDate": "2013-01-05", "Reporting_Airline": "AA", "Flight_Number_Reporting_Airline": "1", "Origin": "AAA", "Dest": "BBB"}


def land(folder, name, rows, columns=RECORD_COLUMNS, loaded="2013-02-01T00:00:00.000000Z"):
    """A CSV file of ``rows``, landed in the order of the names."""
    lines = [",".join(columns)]
    lines += [",".join((FLIGHT | {"source_file": name, "loaded_at": loaded} | row).get(c, "") for c in columns) for row in rows]
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    os.utime(path, (1_600_000_000 + ord(name[0]),) * 2)


def types(spark, folder):
    return {r.column_name: r.type for r in inferred_flight_schema(read_flight_files(spark, folder, infer_types=True)).collect()}


def test_one_cell_decides_a_type(spark, scratch):
    land(scratch, "a", [{"DepDelay": "5.00", "ArrDelay": "007", "Distance": "3000000000"}, {"Cancelled": "True"}], FILE_COLUMNS)
    found = types(spark, scratch)
    names = ["FlightDate", "Origin", "DepDelay", "ArrDelay", "Distance", "Cancelled", "Tail_Number"]
    assert [found[n] for n in names] == ["date", "string", "double", "int", "bigint", "boolean", "string"]
    land(scratch, "b", [{"DepDelay": "NA", "ArrDelay": "1.5"}], FILE_COLUMNS)
    found = types(spark, scratch)
    assert (found["DepDelay"], found["ArrDelay"]) == ("string", "double")


@pytest.mark.parametrize("infer", [True, False])
def test_other_headers_are_refused(spark, scratch, infer):
    land(scratch, "a", [{}], ["Delay", *FILE_COLUMNS[1:]])
    with pytest.raises(Exception, match="(?i)header"):
        read_flight_files(spark, scratch, infer_types=infer).collect()


def test_compressed_files_are_read_like_others(spark, scratch):
    land(scratch, "a", [{"Origin": "AAA"}], FILE_COLUMNS)
    with open(os.path.join(scratch, "a.csv"), "rb") as plain, gzip.open(os.path.join(scratch, "b.csv.gz"), "wb") as packed:
        packed.write(plain.read().replace(b"AAA", b"CCC"))
    assert sorted(r.Origin for r in read_flight_files(spark, scratch).collect()) == ["AAA", "CCC"]
