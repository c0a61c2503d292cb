"""Evaluation of logged scores: binarizing, right/wrong splits, cells, matrix, accuracy."""

from __future__ import annotations

import math

import pytest

from contrail import jobs
from contrail.operators import evaluate
from contrail.sources.tables import read_scored_flights
from tests.oracle import assert_matches

SCORED = "FLIGHT_ID bigint, target string, algorithm string, label double, prediction double, probability array<double>"


def scored_rows(spark, counts: dict[tuple[float, float], int], target: str = "CANCELLED"):
    rows, fid = [], 0
    for (label, pred), n in counts.items():
        for _ in range(n):
            fid += 1
            rows.append((fid, target, "forest", label, pred, [1.0 - pred, pred]))
    return spark.createDataFrame(rows, SCORED)


def cells(df, positive):
    r = evaluate.confusion_counts(df, positive=positive).collect()
    return [(x.tp, x.fp, x.fn, x.tn) for x in r]


def test_binarize_edges(spark):
    df = spark.createDataFrame(
        [(i, "CANCELLED", "forest", 0.0, p, [0.5, 0.5]) for i, p in
         enumerate([0.0, 0.5, None, float("nan"), 0.51, 1.0, 2.0])], SCORED)
    got = [r.binarized_prediction for r in evaluate.binarized_rows(df).orderBy("FLIGHT_ID").collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0]


@pytest.mark.parametrize("counts,positive,expected,acc", [
    ({(0.0, 0.0): 4, (0.0, 1.0): 3, (1.0, 0.0): 2, (1.0, 1.0): 1}, 1.0, (1, 3, 2, 4), 50.0),
    ({(0.0, 0.0): 4, (0.0, 1.0): 3, (1.0, 0.0): 2, (1.0, 1.0): 1}, 0.0, (4, 2, 3, 1), 50.0),
    ({(0.0, 0.0): 9, (1.0, 0.0): 1}, 1.0, (0, 0, 1, 9), 90.0),
    ({(0.0, 0.0): 1, (2.0, 1.0): 1}, 1.0, (0, 0, 0, 1), 100.0),
])
def test_confusion_cells_by_hand(spark, counts, positive, expected, acc):
    df = scored_rows(spark, counts)
    assert cells(df, positive) == [expected]
    got = evaluate.accuracy(evaluate.confusion_counts(df, positive=positive)).first().accuracy_pct
    assert got == pytest.approx(acc)


def test_empty_run_has_null_accuracy(spark):
    df = scored_rows(spark, {(2.0, 1.0): 3})
    report = evaluate.evaluation_report(df).first()
    assert (report.tp, report.fp, report.fn, report.tn, report.n_scored) == (0, 0, 0, 0, 3)
    assert report.accuracy_pct is None


def test_positive_swap_law(spark, tables):
    scored = read_scored_flights(spark, tables["sf0.01"])
    one = {(r.target, r.algorithm): (r.tp, r.fp, r.fn, r.tn) for r in evaluate.confusion_counts(scored, 1.0).collect()}
    zero = {(r.target, r.algorithm): (r.tp, r.fp, r.fn, r.tn) for r in evaluate.confusion_counts(scored, 0.0).collect()}
    assert one.keys() == zero.keys()
    for k, (tp, fp, fn, tn) in one.items():
        assert zero[k] == (tn, fn, fp, tp)


def test_matrix_layout_keeps_actual_positives_in_first_column(spark):
    df = scored_rows(spark, {(0.0, 0.0): 4, (0.0, 1.0): 3, (1.0, 0.0): 2, (1.0, 1.0): 1})
    m = evaluate.confusion_matrix(evaluate.confusion_counts(df)).orderBy("predicted_label").collect()
    # Cancellations: positive class 1, so the first row is predicted_label 1.0 = (tp, fp).
    assert [(r.predicted_label, r.y_is_0, r.y_is_1) for r in m] == [(0.0, 2.0, 4.0), (1.0, 1.0, 3.0)]


def test_split_is_complete(spark, tables):
    scored = read_scored_flights(spark, tables["odd"])
    labelled = scored.where("label IS NOT NULL").count()
    assert evaluate.misclassified(scored).count() + evaluate.correct(scored).count() == labelled


def test_threshold_counts_never_grow(spark, tables):
    rows = evaluate.probability_threshold_counts(read_scored_flights(spark, tables["sf0.01"])).collect()
    by_run: dict = {}
    for r in rows:
        pos1 = r.target == "CANCELLED"
        predicted_one = (r.tp + r.fp) if pos1 else (r.fn + r.tn)
        by_run.setdefault((r.target, r.algorithm), []).append((r.threshold, predicted_one))
    for series in by_run.values():
        values = [v for _, v in sorted(series)]
        assert values == sorted(values, reverse=True)


QUERIES = {
    "binarize_threshold": (jobs.binarize_threshold, evaluate.BINARIZE_SQL),
    "filter_misclassified": (jobs.filter_misclassified, evaluate.MISCLASSIFIED_SQL),
    "filter_correct": (jobs.filter_correct, evaluate.CORRECT_SQL),
    "errors_by_label": (jobs.errors_by_label, evaluate.ERRORS_BY_LABEL_SQL),
    "correct_by_label": (jobs.correct_by_label, evaluate.CORRECT_BY_LABEL_SQL),
    "select_count_for_label": (jobs.select_count_for_label, evaluate.SELECT_COUNT_FOR_LABEL_SQL),
    "first_value_or_zero": (jobs.first_value_or_zero, evaluate.FIRST_VALUE_OR_ZERO_SQL),
    "confusion_counts_pos1": (jobs.confusion_counts_pos1, evaluate.CONFUSION_POS1_SQL),
    "confusion_counts_pos0": (jobs.confusion_counts_pos0, evaluate.CONFUSION_POS0_SQL),
    "confusion_matrix": (jobs.confusion_matrix, evaluate.CONFUSION_MATRIX_SQL),
    "accuracy_percent": (jobs.accuracy_percent, evaluate.ACCURACY_SQL),
    "evaluation_report": (jobs.evaluation_report, evaluate.EVALUATION_REPORT_SQL),
    "parquet_sink_overwrite": (jobs.parquet_sink_overwrite, evaluate.CONFUSION_MATRIX_SQL),
    "probability_threshold_counts": (jobs.probability_threshold_counts, evaluate.THRESHOLD_COUNTS_SQL),
    "accuracy_by_airline": (jobs.accuracy_by_airline, evaluate.ACCURACY_BY_AIRLINE_SQL),
    "misclassified_flights_detail": (jobs.misclassified_flights_detail, evaluate.MISCLASSIFIED_DETAIL_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, tables, name, scale):
    job, sql = QUERIES[name]
    assert_matches(job(spark, tables[scale]), tables[scale], sql)


def test_accuracy_by_airline_sums_to_report(spark, tables):
    d = tables["odd"]
    by_airline = jobs.accuracy_by_airline(spark, d).groupBy("target", "algorithm").sum("tp", "fp", "fn", "tn")
    report = {(r.target, r.algorithm): (r.tp, r.fp, r.fn, r.tn) for r in jobs.evaluation_report(spark, d).collect()}
    for r in by_airline.collect():
        assert report[(r.target, r.algorithm)] == (r["sum(tp)"], r["sum(fp)"], r["sum(fn)"], r["sum(tn)"])


def test_sink_overwrites(spark, tables):
    first = jobs.parquet_sink_overwrite(spark, tables["sf0.001"]).count()
    second = jobs.parquet_sink_overwrite(spark, tables["sf0.001"]).count()
    assert first == second and not math.isnan(first)
