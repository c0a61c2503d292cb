"""Flight deliveries: current rows, repeats, lateness, scope, labels, rule checks."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from contrail import jobs
from contrail.operators import deliveries, split, validate
from contrail.schema import RECORD_SCHEMA
from contrail.sources.tables import read_flight_records
from tests.oracle import assert_matches


def record(fid: int, ingested: dt.datetime, **values):
    row = {c: None for c in RECORD_SCHEMA.fieldNames()}
    row.update(FLIGHT_ID=fid, INGESTED_AT=ingested, YEAR=2025, MONTH=3, DAY=1, DIVERTED=0)
    row.update(values)
    return tuple(row[c] for c in RECORD_SCHEMA.fieldNames())


T0 = dt.datetime(2025, 3, 1, 12, 0)


def test_latest_delivery_wins_whatever_the_order(spark):
    rows = [record(1, T0 + dt.timedelta(hours=5), DEPARTURE_DELAY=30),
            record(1, T0, DEPARTURE_DELAY=10),
            record(1, T0 + dt.timedelta(hours=5), DEPARTURE_DELAY=30),
            record(2, T0, DEPARTURE_DELAY=None)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    for shuffled in (df, df.repartition(3), df.orderBy("INGESTED_AT")):
        got = {r.FLIGHT_ID: r.DEPARTURE_DELAY for r in deliveries.current_flights(shuffled).collect()}
        assert got == {1: 30, 2: None}


def test_late_rows_boundary(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [record(1, day + dt.timedelta(days=7)), record(2, day + dt.timedelta(days=7, microseconds=1)),
            record(3, day + dt.timedelta(days=30, hours=23))]
    got = {r.FLIGHT_ID: r.lateness_days for r in deliveries.late_rows(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert got == {2: 7, 3: 30}


def test_rules(spark):
    ok = dict(AIRLINE="AA", FLIGHT_NUMBER=1, ORIGIN_AIRPORT="SAN", DESTINATION_AIRPORT="SFO",
              SCHEDULED_DEPARTURE=930, SCHEDULED_ARRIVAL=1130, DISTANCE=400, CANCELLED=0,
              DEPARTURE_DELAY_INDEX=1, DEPARTURE_DELAY=15, ARRIVAL_DELAY_INDEX=0, ARRIVAL_DELAY=14)
    rows = [record(1, T0, **ok),
            record(2, T0, **{**ok, "DISTANCE": None}),
            record(3, T0, **{**ok, "CANCELLED": 2}),
            record(4, T0, **{**ok, "DEPARTURE_DELAY": 14}),
            record(5, T0, **{**ok, "ORIGIN_AIRPORT": "san"}),
            record(6, T0, **{**ok, "AIRLINE": "A1 "}),
            record(7, T0, **{**ok, "WHEELS_ON": 1260}),
            record(8, T0, **{**ok, "DESTINATION_AIRPORT": "12345", "ARRIVAL_TIME": -5})]
    got = sorted((r.FLIGHT_ID, r.rule) for r in validate.violations(spark.createDataFrame(rows, RECORD_SCHEMA)).collect())
    assert got == [(2, "null_feature"), (3, "bad_label"), (4, "label_mismatch"), (5, "bad_code"),
                   (6, "bad_code"), (7, "bad_clock"), (8, "bad_clock"), (8, "bad_code")]


def test_split_ignores_partitioning(spark, tables):
    records = read_flight_records(spark, tables["odd"])
    a = {(r.FLIGHT_ID, r.is_train) for r in split.split_assignment(records).collect()}
    b = {(r.FLIGHT_ID, r.is_train) for r in split.split_assignment(records.repartition(7)).collect()}
    assert a == b
    share = sum(1 for _, t in a if t) / len(a)
    assert 0.65 < share < 0.75


QUERIES = {
    "flight_records_current": (jobs.flight_records_current, deliveries.CURRENT_FLIGHTS_SQL),
    "duplicate_flight_report": (jobs.duplicate_flight_report, deliveries.DUPLICATE_REPORT_SQL),
    "late_flight_rows": (jobs.late_flight_rows, deliveries.LATE_ROWS_SQL),
    "validate_flight_rows": (jobs.validate_flight_rows, validate.VALIDATE_SQL),
    "preview_rows": (jobs.preview_rows, deliveries.PREVIEW_SQL),
    "restrict_to_airport": (jobs.restrict_to_airport, deliveries.RESTRICT_TO_AIRPORT_SQL),
    "label_delay_index": (jobs.label_delay_index, deliveries.DELAY_LABELS_SQL),
    "train_test_split": (jobs.train_test_split, split.TRAIN_TEST_SPLIT_SQL),
    "split_balance": (jobs.split_balance, split.SPLIT_BALANCE_SQL),
    "class_balance": (jobs.class_balance, split.CLASS_BALANCE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, tables, name, scale):
    job, sql = QUERIES[name]
    assert_matches(job(spark, tables[scale]), tables[scale], sql)


def test_approx_distinct_within_five_percent(spark, tables):
    d = tables["odd"]
    records = read_flight_records(spark, d)
    approx = {r.column: r.approx_distinct for r in jobs.approx_distinct_levels(spark, d).collect()}
    for column, estimate in approx.items():
        exact = records.select(column).where(f"{column} IS NOT NULL").distinct().count()
        assert abs(estimate - exact) <= 0.05 * exact


def test_one_restricted_table_is_read_from_several_threads(spark):
    flights = spark.createDataFrame([(i, c, "LAX") for i, c in enumerate(("SAN", " san\u2003", "SFO", None))],
                                    "FLIGHT_ID long, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    kept = deliveries.restrict_to_airport(flights.repartition(2), "\u3000San ")
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda n: sorted(r[0] for r in kept.where(f"FLIGHT_ID <> {n + 9}").collect()), range(60)))
    assert found == [[0, 1]] * 60


def test_parts_that_form_no_date_give_none(spark):
    parts = [(2024, 2, 29), (2023, 2, 29), (2024, 13, 1), (2024, 1, 0), (10000, 1, 1), (-1, 1, 1), (33, 4, 5), (None, 1, 1), (2024, None, 1)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(parts)], "i int, YEAR int, MONTH int, DAY int")
    found = dict(map(tuple, rows.select("i", deliveries.flight_date()).collect()))
    assert {parts[i]: d for i, d in found.items() if d} == {(2024, 2, 29): dt.date(2024, 2, 29), (33, 4, 5): dt.date(33, 4, 5)}
