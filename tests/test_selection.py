"""Histories as known at a moment, strict encoding, backtests and tuning."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import history
from contrail.schema import DEPARTURE_DELAY
from tests.oracle import assert_matches


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour)


def test_history_as_known_when_published(spark):
    columns = "FLIGHT_ID long, INGESTED_AT timestamp, AIRLINE string, DESTINATION_AIRPORT string, CANCELLED int, DEPARTURE_DELAY_INDEX int"
    records = spark.createDataFrame([
        (1, at(1), "AA", "SAN", 0, 1), (1, at(1), "AA", "SAN", 0, 1),
        (1, at(3, 5), "AA", "SAN", 1, None),
        (2, at(2), "AA", "SAN", 0, 0), (2, at(4), "AA", "LAX", 0, 0),
        (3, at(2), "AA", None, 0, 0), (4, at(1), "aa", "SAN", 2, 2), (5, None, "AA", "SAN", 1, 1)], columns)
    schedule = spark.createDataFrame([
        (10, "AA", "SAN", at(3, 4)), (11, "AA", "SAN", at(3, 5)), (12, "AA", "SAN", at(9)), (13, "AA", "LAX", at(3)),
        (14, "aa", "SAN", at(1)), (15, None, "SAN", at(9)), (16, "AA", "SAN", None)],
        "FLIGHT_ID long, AIRLINE string, DESTINATION_AIRPORT string, PUBLISHED_AT timestamp")
    got = {r[0]: tuple(r)[2:] for r in history.carrier_destination_history(schedule, records).collect()}
    assert got == {10: (2, 0.0, 0.5), 11: (2, 0.5, 0.0), 12: (1, 1.0, None), 13: (0, None, None),
                   14: (1, None, None), 15: (0, None, None), 16: (0, None, None)}


def test_history_equals_sql(spark, tables):
    assert_matches(jobs.carrier_destination_history(spark, tables["sf0.001"]), tables["sf0.001"], history.CARRIER_HISTORY_SQL)


def flights(spark, n: int):
    """Made-up flights: every other one late, the last third in 2025, some then by a new carrier."""
    late = F.col("id") >= n * 2 // 3
    return spark.range(n).select(
        F.col("id").alias("FLIGHT_ID"), F.when(late, 2025).otherwise(2024).alias("YEAR"),
        (F.col("id") % 2 + 1).cast("int").alias("MONTH"), F.when(late & (F.col("id") % 5 == 0), "ZZ").otherwise("AA").alias("AIRLINE"),
        (F.col("id") % 2).cast("int").alias("FLIGHT_NUMBER"), F.concat(F.lit("P"), F.col("id") % 3).alias("DESTINATION_AIRPORT"),
        F.lit(900).alias("SCHEDULED_DEPARTURE"), F.lit(300).alias("DISTANCE"),
        *((F.col("id") % 2).cast("int").alias(c) for c in ("CANCELLED", "DEPARTURE_DELAY_INDEX")))


def test_recent_delays_as_known_each_morning(spark, tables):
    records = jobs.read_flight_records(spark, tables["sf0.001"])
    rows = {(r.FLIGHT_ID, r.at): r for r in records.select(
        "FLIGHT_ID", F.unix_micros("INGESTED_AT").alias("at"), "ORIGIN_AIRPORT", "DEPARTURE_DELAY_INDEX", "YEAR", "MONTH", "DAY").collect()}
    got = {(r.ORIGIN_AIRPORT, r.day): (r.recent_flights, r.recent_share) for r in history.recent_delays(records).collect()}
    hub = max({a for a, _ in got}, key=lambda a: sum(k[0] == a for k in got))
    seen = 0
    for offset in range(0, 700, 97):
        day = date(2024, 1, 3) + timedelta(days=offset)
        latest = {}
        for (flight, at), r in sorted(rows.items(), key=lambda x: x[0][1]):
            if at < (day - date(1970, 1, 1)).days * 86_400_000_000:
                latest[flight] = r
        late = [r.DEPARTURE_DELAY_INDEX for r in latest.values() if r.ORIGIN_AIRPORT == hub and r.DEPARTURE_DELAY_INDEX in (0, 1)
                and 1 <= (day - date(r.YEAR, r.MONTH, r.DAY)).days <= 7]
        assert got.get((hub, day), (0, None))[0] == len(late)
        if late:
            seen += 1
            assert got[hub, day][1] == pytest.approx(sum(late) / len(late))
    assert seen > 3


def test_trial_with_and_without_recent_delays(spark, tables):
    rows = {(r.algorithm, r.with_history): r for r in jobs.recent_delay_trial(spark, tables["sf0.001"]).collect()}
    assert len(rows) == 4 and len({tuple(r)[2:5] for r in rows.values()}) == 1
    assert all(0 < r.roc_auc < 1 and 0 < r.n_with_history <= r.n_scored for r in rows.values())
