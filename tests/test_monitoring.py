"""Reports over logged scores and flights, on tables small enough to check by hand."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import deliveries, evaluate
from contrail.plans.formula import FormulaEncoder, LevelDictionary
from contrail.plans.presets import run_targets
from contrail.schema import DEPARTURE_DELAY, Formula

SCORES = "target string, algorithm string, label double, probability array<double>, prediction double"
NAN = float("nan")


def scored(spark, *rows, target="CANCELLED"):
    return spark.createDataFrame([(target, "forest", label, None if p is None else [1 - p, p], float(bool(p and p > 0.5)))
                                  for label, p in rows], SCORES)


def test_counts_per_label(spark):
    rows = scored(spark, (1.0, 0.9), (1.0, 0.1), (1.0, 0.2), (0.0, 0.3), (None, 0.9)).withColumn("FLIGHT_ID", F.lit(1))
    assert [tuple(r)[2:] for r in evaluate.errors_by_label(rows).collect()] == [(1.0, 2)]
    assert sorted(tuple(r)[2:] for r in evaluate.correct_by_label(rows).collect()) == [(0.0, 1), (1.0, 1)]
    assert evaluate.select_count_for_label(evaluate.errors_by_label(rows), 0.0).count() == 0
    assert sorted(tuple(r)[2:] for r in evaluate.errors_for_labels(rows).collect()) == [(0.0, 0), (1.0, 2)]


def test_airport_codes_ignore_white_space_and_case(spark):
    flights = spark.createDataFrame([("SAN\t", "LAX"), ("JFK", " san"), ("JFK", "LAX"), (None, None)],
                                    "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    assert deliveries.restrict_to_airport(flights, " San").count() == 2


def test_delay_labels_and_repeats(spark):
    rows = spark.createDataFrame([(1, 1, 15, 14), (1, 1, 15, 14), (2, 1, None, 20)],
                                 "FLIGHT_ID long, INGESTED_AT int, DEPARTURE_DELAY int, ARRIVAL_DELAY int")
    assert sorted(map(tuple, deliveries.delay_labels(rows).collect())) == [(1, 1, 1, 0), (2, 1, 0, 1)]
    assert [tuple(r)[:4] for r in deliveries.duplicate_report(rows).collect()] == [(1, 2, 1, 1)]
    assert [r.FLIGHT_ID for r in deliveries.preview(rows, 2).collect()] == [1, 1]


def test_encoder_takes_more_than_a_hundred_thousand_levels(spark):
    rows = spark.range(120_000).select(F.concat(F.lit("v"), "id").alias("A"), F.lit(1).alias("y"), F.col("id").alias("FLIGHT_ID"))
    encoder = FormulaEncoder(Formula("y", ("A",))).fit(rows)
    assert encoder.num_slots == 119_999
    assert encoder.to_vectors(rows.limit(10), keep=["FLIGHT_ID"]).count() == 10


def test_unknown_values_encode_to_zeros(spark, scratch):
    rows = spark.createDataFrame([(1, "a", 2), (2, "b", 3), (3, None, None), (4, "z", 1)], "FLIGHT_ID long, A string, n int")
    levels = LevelDictionary.fit(rows.where("A < 'c'"), Formula("n", ("A", "n")), f"{scratch}/levels")
    got = {r.FLIGHT_ID: [str(x) for x in r.features] for r in levels.encode(rows, ["FLIGHT_ID"], keep_invalid=True).collect()}
    assert got == {1: ["1.0", "0.0", "2.0"], 2: ["0.0", "1.0", "3.0"], 3: ["0.0", "0.0", "nan"], 4: ["0.0", "0.0", "1.0"]}


def flights(spark, n):
    return spark.range(n).select(
        F.col("id").alias("FLIGHT_ID"), F.lit("AA").alias("AIRLINE"), F.col("id").cast("int").alias("FLIGHT_NUMBER"),
        *(F.concat(F.lit("P"), F.col("id") % 3).alias(c) for c in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")),
        *(F.lit(900).alias(c) for c in ("SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DISTANCE")),
        *((F.col("id") % 2).cast("int").alias(c) for c in ("CANCELLED", "DEPARTURE_DELAY_INDEX", "ARRIVAL_DELAY_INDEX")))


@pytest.mark.parametrize("n", [0, 1])
def test_presets_report_without_test_or_training_rows(spark, scratch, n):
    run = run_targets(flights(spark, n), scratch, (DEPARTURE_DELAY,))[DEPARTURE_DELAY.column]
    for report in run.reports.values():
        row = report.first()
        assert (row.tp, row.fp, row.fn, row.tn, row.n_scored, row.accuracy_pct) == (0, 0, 0, 0, 0, None)


def test_airport_comparison_of_a_small_airport(spark, tables):
    rare = (spark.read.parquet(f"{tables['sf0.001']}/flight_records.parquet").groupBy("DESTINATION_AIRPORT").count()
            .where("DESTINATION_AIRPORT is not null").orderBy("count", "DESTINATION_AIRPORT").first()[0])
    report = jobs.airport_model_comparison(spark, tables["sf0.001"], rare).collect()
    assert len(report) == 6 and all(r.tp + r.fp + r.fn + r.tn == r.n_scored for r in report)


def test_comparison_from_export_lines(spark, tables):
    report = jobs.csv_model_comparison(spark, tables["sf0.001"]).collect()
    assert len({(r.target, r.algorithm) for r in report}) == 6
    assert all(r.tp + r.fp + r.fn + r.tn == r.n_scored > 0 for r in report)
