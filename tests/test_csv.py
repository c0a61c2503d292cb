"""Export lines: lenient and strict reads by position, quarantine, header checks."""

from __future__ import annotations

import os

import pytest

from contrail import jobs
from contrail.schema import FLIGHT_COLUMNS
from contrail.sources import csv_lines
from contrail.sources.tables import read_csv_lines
from tests.oracle import assert_matches

LINE_SCHEMA = "source_file string, line_number bigint, line string"
HEADER = ",".join(FLIGHT_COLUMNS)


def line(**overrides) -> str:
    """A well-formed 33-field line with some fields replaced (made-up values)."""
    values = {c: "1" for c in FLIGHT_COLUMNS}
    values.update({"AIRLINE": "AA", "TAIL_NUMBER": "N123", "ORIGIN_AIRPORT": "SAN", "DESTINATION_AIRPORT": "SFO"})
    values.update(overrides)
    return ",".join(values[c] for c in FLIGHT_COLUMNS)


def lines_df(spark, lines: list[str], header: str = HEADER):
    rows = [("f.csv", 1, header)] + [("f.csv", i + 2, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_lenient_types_field_by_field(spark):
    df = lines_df(spark, [
        line(YEAR="0005", AIRLINE='"AA"', FLIGHT_NUMBER="12.0", CANCELLATION_REASON="B"),
        line(MONTH="NA", DAY="+5", DAY_OF_WEEK=" 5", TAIL_NUMBER="n 1 ", DISTANCE="-17"),
        "",
        line() + ",extra",
        ",".join(line().split(",")[:20]),
    ])
    rows = {r.line_number: r for r in csv_lines.lenient_scan(df).collect()}
    assert sorted(rows) == [2, 3, 5, 6]
    assert (rows[2].YEAR, rows[2].AIRLINE, rows[2].FLIGHT_NUMBER, rows[2].CANCELLATION_REASON) == (5, "AA", None, None)
    assert (rows[3].MONTH, rows[3].DAY, rows[3].DAY_OF_WEEK) == (None, None, None)
    assert rows[3].TAIL_NUMBER == "n 1 " and rows[3].DISTANCE == -17
    assert rows[5].WEATHER_DELAY == 1
    assert rows[6].WHEELS_ON == 1 and rows[6].TAXI_IN is None and rows[6].WEATHER_DELAY is None


def test_strict_accepts_and_quarantines(spark):
    df = lines_df(spark, [
        line(),
        line(YEAR="00012"),
        line(MONTH="12.0", DAY="x"),
        line(CANCELLATION_REASON="A"),
        line(DISTANCE="99999999999"),
        line() + ",",
        ",".join(line().split(",")[:32]),
        line(AIRLINE=""),
        line(),
    ])
    accepted, rejected = csv_lines.strict_scan(df)
    assert sorted(r.line_number for r in accepted.collect()) == [2, 3, 9, 10]
    got = {r.line_number: (r.reason, r.n_fields, r.bad_column) for r in rejected.collect()}
    assert got == {
        4: ("bad_integer", 33, "MONTH"),
        5: ("bad_integer", 33, "CANCELLATION_REASON"),
        6: ("bad_integer", 33, "DISTANCE"),
        7: ("field_count", 34, None),
        8: ("field_count", 32, None),
    }
    assert [r.AIRLINE for r in accepted.where("line_number = 9").collect()] == [None]


def test_header_check(spark):
    swapped = FLIGHT_COLUMNS.copy()
    swapped[7], swapped[8] = swapped[8], swapped[7]
    rows = [("a", 1, HEADER.lower()), ("b", 1, ",".join(swapped)), ("c", 1, ",".join(FLIGHT_COLUMNS[:32])),
            ("d", 1, HEADER + ",EXTRA"), ("e", 1, ",".join(f'"{c}"' for c in FLIGHT_COLUMNS)), ("e", 2, line())]
    got = {r.source_file: (r.header_ok, r.first_mismatch)
           for r in csv_lines.header_check(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == {"a": (True, None), "b": (False, 8), "c": (False, 33), "d": (False, 34), "e": (True, None)}


QUERIES = {
    "csv_scan_schema": (jobs.csv_scan_schema, csv_lines.CSV_SCAN_SCHEMA_SQL),
    "csv_scan_quarantine": (jobs.csv_scan_quarantine, csv_lines.CSV_QUARANTINE_SQL),
    "csv_header_check": (jobs.csv_header_check, csv_lines.CSV_HEADER_CHECK_SQL),
    "csv_ingest": (jobs.csv_ingest, csv_lines.CSV_INGEST_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, tables, name, scale):
    job, sql = QUERIES[name]
    assert_matches(job(spark, tables[scale]), tables[scale], sql)


def test_lines_are_split_once(spark, tables):
    classified = csv_lines.classify(read_csv_lines(spark, tables["sf0.001"]))
    for result in (csv_lines.accepted_rows(classified), csv_lines.rejected_lines(classified)):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
