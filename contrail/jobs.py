"""Named jobs: each takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns its result as a DataFrame.

Jobs that write (models, matrices, quarantine and current tables, stream
progress) put their output under the session's shared checkpoint folder
(``spark.checkpoint.dir``) in ``contrail/<job>/<input tag>``, replacing what
an earlier run over the same input left there, and return a DataFrame read
back from what they wrote.  The input tag keeps runs over different inputs
apart, so a stream never mixes two inputs' progress.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import deliveries, evaluate, history, monitoring, split, validate
from contrail.operators.current_table import merge_current, read_current
from contrail.plans import presets, saved_models, scoring, selection
from contrail.plans.formula import FormulaEncoder, LevelDictionary, level_counts
from contrail.plans.models import (
    ModelBundle,
    class1_probability,
    fit,
    forest_node_data,
    logreg_coefficients,
    score,
)
from contrail.schema import ARRIVAL_DELAY, CANCELLATION, DEPARTURE_DELAY, FLIGHT_COLUMNS, TARGETS, Target, model_id
from contrail.session import complete_folders, input_files, work_path
from contrail.sources import csv_lines
from contrail.sources.csv_files import read_flight_csv, write_flight_csv
from contrail.sources.tables import (
    read_csv_lines,
    read_flight_records,
    read_forest_nodes,
    read_model_slots,
    read_scheduled_flights,
    read_scored_flights,
    stream_path,
)
from contrail.streaming import jobs as streams


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    tag = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag)


def progress_dir(spark: SparkSession, job: str, tables_dir: str, table: str) -> str:
    """Where a job keeps what it has made of ``table`` so far.

    Files may be added between runs.  When one that an earlier run saw has changed
    or gone, the table was replaced: the job then starts anew in another folder.
    """
    base = output_dir(spark, job, tables_dir)
    files = input_files(spark, stream_path(tables_dir, table))
    runs = complete_folders(spark, f"{base}/inputs")
    number = max(map(int, runs), default=0)
    seen = spark.read.parquet(f"{base}/inputs/{number:012d}").collect() if runs else []
    same = {tuple(r)[:3] for r in seen if r["path"]} <= set(files)
    folder = seen[0]["folder"] if seen and same else f"{base}/{number + 1}"
    rows = [(*f, folder) for f in files] or [(None, None, None, folder)]
    spark.createDataFrame(rows, "path string, length long, changed long, folder string").coalesce(1) \
        .write.parquet(f"{base}/inputs/{number + 1:012d}")
    return folder


MODEL_COLUMNS = presets.MODEL_COLUMNS
SCHEDULE_MODEL_COLUMNS = ["AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
                          "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DISTANCE"]


def _current(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Current flights narrowed to ``columns`` before the dedup aggregate, so
    the scan reads only those columns (a struct inside an aggregate would
    otherwise keep every column alive)."""
    records = read_flight_records(spark, tables_dir).select("FLIGHT_ID", "INGESTED_AT", *columns)
    return deliveries.current_flights(records)


def _schedule(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Latest publication of each upcoming flight, narrowed to ``columns``."""
    scheduled = read_scheduled_flights(spark, tables_dir).select("FLIGHT_ID", "PUBLISHED_AT", *columns)
    return scoring.latest_schedule(scheduled)


# ---------------------------------------------------------------------------
# Evaluation of logged scores

def binarize_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged prediction as a strict 0/1 class (threshold 0.5)."""
    return evaluate.binarized_rows(read_scored_flights(spark, tables_dir))


def filter_misclassified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged rows whose label differs from the binarized prediction."""
    return evaluate.misclassified(read_scored_flights(spark, tables_dir))


def filter_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged rows whose label equals the binarized prediction."""
    return evaluate.correct(read_scored_flights(spark, tables_dir))


def errors_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misclassified rows per run and true label."""
    return evaluate.errors_by_label(read_scored_flights(spark, tables_dir))


def correct_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correctly classified rows per run and true label."""
    return evaluate.correct_by_label(read_scored_flights(spark, tables_dir))


def select_count_for_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label-0 error count of each run (no row when a run has none)."""
    return evaluate.select_count_for_label(evaluate.errors_by_label(read_scored_flights(spark, tables_dir)), 0.0)


def first_value_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of labels 0 and 1 for every run, zero when absent."""
    return evaluate.errors_for_labels(read_scored_flights(spark, tables_dir), (0.0, 1.0))


def confusion_counts_pos1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells per run with label 1 positive."""
    return evaluate.confusion_counts(read_scored_flights(spark, tables_dir), positive=1.0)


def confusion_counts_pos0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells per run with label 0 positive."""
    return evaluate.confusion_counts(read_scored_flights(spark, tables_dir), positive=0.0)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-row matrix of every run, each target with its own positive class."""
    cells = evaluate.confusion_counts(read_scored_flights(spark, tables_dir))
    return evaluate.confusion_matrix(cells)


def accuracy_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy in percent per run."""
    return evaluate.accuracy(evaluate.confusion_counts(read_scored_flights(spark, tables_dir)))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells, rows scored and accuracy of every run in one pass."""
    return evaluate.evaluation_report(read_scored_flights(spark, tables_dir))


def parquet_sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each run's matrix to its own Parquet folder, twice; read all back."""
    out = output_dir(spark, "parquet_sink_overwrite", tables_dir)
    matrix = evaluate.confusion_matrix(evaluate.confusion_counts(read_scored_flights(spark, tables_dir)))
    for _ in range(2):
        evaluate.write_matrices(matrix, f"{out}/runs")
    return spark.read.schema("predicted_label double, y_is_0 double, y_is_1 double, target string, algorithm string") \
        .parquet(f"{out}/runs").select("target", "algorithm", "predicted_label", "y_is_0", "y_is_1")


def probability_threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and accuracy per run at class-1 probability cuts 0.1 ... 0.9."""
    return evaluate.probability_threshold_counts(read_scored_flights(spark, tables_dir))


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed share of label 1 against mean probability in ten bins per run."""
    return monitoring.calibration(read_scored_flights(spark, tables_dir))


def ranking_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each run ranks flights, whatever the threshold."""
    return monitoring.ranking_quality(read_scored_flights(spark, tables_dir))


def delay_cause_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of arrival delay by cause per carrier and month over current flights."""
    return monitoring.delay_causes(_current(spark, tables_dir, ["AIRLINE", "YEAR", "MONTH", *monitoring.CAUSES.values()]))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far upcoming flights have moved from those the encoders learned from."""
    return monitoring.feature_drift(_current(spark, tables_dir, MODEL_COLUMNS),
                                    _schedule(spark, tables_dir, SCHEDULE_MODEL_COLUMNS))


def accuracy_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and accuracy per run and carrier."""
    return evaluate.accuracy_by_airline(read_scored_flights(spark, tables_dir),
                                        _current(spark, tables_dir, ["AIRLINE"]))


def misclassified_flights_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misclassified rows with carrier, route, departure time and month."""
    return evaluate.misclassified_detail(read_scored_flights(spark, tables_dir),
                                         _current(spark, tables_dir, evaluate.DETAIL_COLUMNS))


# ---------------------------------------------------------------------------
# Export lines

def csv_scan_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines read leniently by position into the flight schema."""
    return csv_lines.lenient_scan(read_csv_lines(spark, tables_dir))


def csv_scan_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a strict read rejects, with reasons, written to a quarantine table."""
    out = output_dir(spark, "csv_scan_quarantine", tables_dir)
    _, rejected = csv_lines.strict_scan(read_csv_lines(spark, tables_dir))
    return presets.write_table(rejected, f"{out}/quarantine")


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each export file's header names the schema in order."""
    return csv_lines.header_check(read_csv_lines(spark, tables_dir))


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines into a typed table; rejected lines into a quarantine."""
    out = output_dir(spark, "csv_ingest", tables_dir)
    flights, _ = csv_lines.write_classified(csv_lines.classify(read_csv_lines(spark, tables_dir)), f"{out}/lines")
    return flights


def csv_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest as a restartable stream over the export lines."""
    out = progress_dir(spark, "csv_incremental_ingest", tables_dir, "flight_csv_lines")
    streams.csv_ingest_stream(spark, stream_path(tables_dir, "flight_csv_lines"), out)
    return streams.read_ingested(spark, out)


# ---------------------------------------------------------------------------
# Flight deliveries

def flight_records_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert deliveries into the current flight table (one row per flight)."""
    out = progress_dir(spark, "flight_records_current", tables_dir, "flight_records")
    records = read_flight_records(spark, tables_dir)
    merge_current(records, f"{out}/current", deliveries.KEY, deliveries.VERSION)
    return read_current(spark, f"{out}/current", records.schema)


def duplicate_flight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights delivered more than once, with row and version counts."""
    return deliveries.duplicate_report(read_flight_records(spark, tables_dir))


def late_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries ingested more than seven days after the flight date."""
    return deliveries.late_rows(read_flight_records(spark, tables_dir), 7)


def validate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries breaking the model rules, written to a quarantine table."""
    out = output_dir(spark, "validate_flight_rows", tables_dir)
    return presets.write_table(validate.violations(read_flight_records(spark, tables_dir)),
                               f"{out}/quarantine")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 deliveries by FLIGHT_ID, then INGESTED_AT."""
    return deliveries.preview(read_flight_records(spark, tables_dir), 50)


def restrict_to_airport(spark: SparkSession, tables_dir: str, airport: str | None = None) -> DataFrame:
    """Deliveries from or to one airport (default: the most frequent destination)."""
    records = read_flight_records(spark, tables_dir)
    airport = airport or deliveries.most_frequent_value(records, "DESTINATION_AIRPORT")
    return deliveries.restrict_to_airport(records, airport)


def label_delay_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 delay labels from delay minutes (threshold 15)."""
    return deliveries.delay_labels(read_flight_records(spark, tables_dir), 15)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's keyed bucket and side (about 70/30)."""
    return split.split_assignment(read_flight_records(spark, tables_dir))


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows and label-1 share per side of the split, per target."""
    return split.split_balance(_current(spark, tables_dir, MODEL_COLUMNS))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts and shares of the three labels over current flights."""
    return split.class_balance(_current(spark, tables_dir, MODEL_COLUMNS))


def approx_distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of each string column (HyperLogLog++, 1% error)."""
    records = read_flight_records(spark, tables_dir)
    columns = ("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    wide = records.agg(*[F.approx_count_distinct(c, 0.01).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("approx_distinct"))
                     for c in columns])
    return wide.select(F.inline(rows))


# ---------------------------------------------------------------------------
# Formula encoding

def _usable(current: DataFrame, target: Target) -> DataFrame:
    return split.usable_rows(current, target).select("FLIGHT_ID", *target.formula.columns)


def formula_fit_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels of every string term of the three formulas, most frequent first."""
    current = _current(spark, tables_dir, MODEL_COLUMNS)
    parts = [level_counts(_usable(current, t), t.formula.string_terms)
             .select(F.lit(t.column).alias("target"), "column", "level", "n_rows", "level_index", "dropped")
             for t in TARGETS]
    return presets.union_all(parts)


def _dictionary(spark: SparkSession, tables_dir: str, job: str, usable: DataFrame, target: Target) -> LevelDictionary:
    return LevelDictionary.fit(usable, target.formula, f"{output_dir(spark, job, tables_dir)}/{target.column}")


def formula_slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature slot of the three formulas, in slot order."""
    current = _current(spark, tables_dir, MODEL_COLUMNS)
    return presets.union_all([
        _dictionary(spark, tables_dir, "formula_slot_names", _usable(current, t), t).slots()
        .select(F.lit(t.column).alias("target"), "slot", "name") for t in TARGETS])


def _encode_job(spark: SparkSession, tables_dir: str, target: Target) -> DataFrame:
    out = output_dir(spark, f"formula_encode/{target.column}", tables_dir)
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current", list(target.formula.columns))
    usable = _usable(current, target)
    labelled = usable.withColumn("label", F.col(target.column).cast("double"))
    return (_dictionary(spark, tables_dir, "formula_encode", usable, target)
            .encode(labelled, ["FLIGHT_ID", "label"]).select("FLIGHT_ID", "features", "label"))


def formula_encode_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays and labels of usable current flights, cancellation formula."""
    return _encode_job(spark, tables_dir, CANCELLATION)


def formula_encode_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays and labels of usable current flights, departure formula."""
    return _encode_job(spark, tables_dir, DEPARTURE_DELAY)


def formula_encode_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays and labels of usable current flights, arrival formula."""
    return _encode_job(spark, tables_dir, ARRIVAL_DELAY)


def formula_encode_keep_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming flights encoded with all levels kept; unknown values give zeros."""
    current = _current(spark, tables_dir, MODEL_COLUMNS)
    levels = _dictionary(spark, tables_dir, "formula_encode_keep_invalid", _usable(current, DEPARTURE_DELAY), DEPARTURE_DELAY)
    schedule = _schedule(spark, tables_dir, list(DEPARTURE_DELAY.formula.terms))
    return levels.encode(schedule, ["FLIGHT_ID"], keep_invalid=True)


def unseen_levels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier/airport values of upcoming flights never seen in past flights."""
    schedule = _schedule(spark, tables_dir, list(scoring.CODE_COLUMNS))
    return scoring.unseen_levels(schedule, read_flight_records(spark, tables_dir))


def strict_encode_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming flights encoded day by day; one null or unknown value refuses its whole day.

    Writes ``vectors`` (``target, FLIGHT_ID, features``) of the accepted days.
    """
    out = output_dir(spark, "strict_encode_by_day", tables_dir)
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current")
    schedule = presets.write_table(_schedule(spark, tables_dir, [*scoring.DAY, *SCHEDULE_MODEL_COLUMNS]), f"{out}/schedule")

    def one(t: Target) -> tuple[DataFrame, DataFrame]:
        encoder = FormulaEncoder(t.formula).fit(_usable(current, t))
        days = presets.write_table(scoring.days_to_encode(encoder, schedule), f"{out}/days/{t.column}")
        named = lambda df: df.select(F.lit(t.column).alias("target"), "*")
        return named(days), named(scoring.encode_accepted(encoder, schedule, days))

    days, vectors = zip(*_per_target(one))
    presets.union_all(list(vectors)).write.mode("overwrite").partitionBy("target").parquet(f"{out}/vectors")
    return presets.union_all(list(days))


def carrier_destination_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upcoming flight with its carrier's record to its destination when it was published."""
    return history.carrier_destination_history(_schedule(spark, tables_dir, history.ROUTE),
                                               read_flight_records(spark, tables_dir))


# ---------------------------------------------------------------------------
# Training presets

def _preset_job(spark: SparkSession, tables_dir: str, target: Target, algorithm: str) -> DataFrame:
    out = output_dir(spark, model_id(target, algorithm), tables_dir)
    return presets.preset(read_flight_records(spark, tables_dir), out, target, algorithm)


def cancellation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest on CANCELLED (positive class 1): cells, rows tested and accuracy."""
    return _preset_job(spark, tables_dir, CANCELLATION, "forest")


def cancellation_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model on CANCELLED (positive class 1)."""
    return _preset_job(spark, tables_dir, CANCELLATION, "logreg")


def departure_delay_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest on DEPARTURE_DELAY_INDEX (positive class 0)."""
    return _preset_job(spark, tables_dir, DEPARTURE_DELAY, "forest")


def departure_delay_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model on DEPARTURE_DELAY_INDEX (positive class 0)."""
    return _preset_job(spark, tables_dir, DEPARTURE_DELAY, "logreg")


def arrival_delay_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest on ARRIVAL_DELAY_INDEX (positive class 0)."""
    return _preset_job(spark, tables_dir, ARRIVAL_DELAY, "forest")


def arrival_delay_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model on ARRIVAL_DELAY_INDEX (positive class 0)."""
    return _preset_job(spark, tables_dir, ARRIVAL_DELAY, "logreg")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six presets on one flight table, one report row each."""
    out = output_dir(spark, "model_comparison", tables_dir)
    runs = presets.run_presets(read_flight_records(spark, tables_dir), out)
    return presets.comparison_report(runs, out)


def airport_model_comparison(spark: SparkSession, tables_dir: str, airport: str | None = None) -> DataFrame:
    """The six presets on one airport's flights (default: most frequent destination)."""
    out = output_dir(spark, "airport_model_comparison", tables_dir)
    records = read_flight_records(spark, tables_dir)
    airport = airport or deliveries.most_frequent_value(records, "DESTINATION_AIRPORT")
    runs = presets.run_presets(records, out, airport=airport)
    return presets.comparison_report(runs, out)


def csv_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six presets straight from landed export lines.

    The lines carry no flight key, so the split is keyed by the whole line; a line
    written twice is two rows on the same side.
    """
    out = output_dir(spark, "csv_model_comparison", tables_dir)
    lines = read_csv_lines(spark, tables_dir)
    rows = csv_lines.lenient_scan(lines, keep=["line"]).select(F.col("line").alias("FLIGHT_ID"), *MODEL_COLUMNS)
    runs = presets.run_targets(presets.write_table(rows, f"{out}/rows"), out)
    return presets.comparison_report(runs, out)


def model_input_file(spark: SparkSession, tables_dir: str, airport: str | None = None) -> DataFrame:
    """The headed CSV file that the models start from, written from raw deliveries and read back."""
    out = output_dir(spark, "model_input_file", tables_dir)
    write_flight_csv(deliveries.model_input(_current(spark, tables_dir, FLIGHT_COLUMNS), airport), f"{out}/flights")
    return read_flight_csv(spark, f"{out}/flights", exact=True)


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six models trained anew; each replaces its saved predecessor only if it ranks test flights better."""
    out = output_dir(spark, "retrain_and_promote", tables_dir)
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current")
    slots, nodes = read_model_slots(spark, tables_dir), read_forest_nodes(spark, tables_dir)
    rows = [row for found in _per_target(lambda t: selection.retrain(current, t, slots, nodes, out)) for row in found]
    return spark.createDataFrame(rows, "model_id string, n_compared long, auc_saved double, auc_new double, promoted boolean")


def recent_delay_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether an airport's delays of the past week improve the departure-delay models.

    Writes ``history`` (``FLIGHT_ID, recent_flights, recent_share``) of every usable flight.
    """
    out = output_dir(spark, "recent_delay_trial", tables_dir)
    records = read_flight_records(spark, tables_dir)
    current = presets.prepare_current(records, f"{out}/current", ["YEAR", "MONTH", "DAY", *MODEL_COLUMNS])
    flights = presets.write_table(history.with_recent_delays(split.usable_rows(current, DEPARTURE_DELAY), records), f"{out}/flights")
    flights.select("FLIGHT_ID", "recent_flights", "recent_share").write.mode("overwrite").parquet(f"{out}/history")
    return spark.createDataFrame(selection.recent_delay_trial(flights, DEPARTURE_DELAY, out), (
        "algorithm string, with_history boolean, n_scored long, n_with_history long, mean_recent_share double, roc_auc double"))


def time_split_backtest(spark: SparkSession, tables_dir: str, cutoff_year: int = 2025) -> DataFrame:
    """The six presets trained on flights before ``cutoff_year`` and tested on each later month."""
    out = output_dir(spark, "time_split_backtest", tables_dir)
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current",
                                      [*selection.MONTH, *MODEL_COLUMNS])
    return presets.union_all(_per_target(lambda t: selection.backtest(current, t, out, cutoff_year)))


def forest_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest settings compared by cross-validation per target; the better forest is trained and saved."""
    out = output_dir(spark, "forest_tuning", tables_dir)
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current")
    rows = [row for found in _per_target(lambda t: selection.tune_forest(current, t, out)) for row in found]
    return spark.createDataFrame(rows, "target string, num_trees int, max_depth int, max_bins int, n_train long, "
                                       "mean_auc double, chosen boolean")


def score_test_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored held-out rows of all six presets, written as one table."""
    out = output_dir(spark, "score_test_flights", tables_dir)
    runs = presets.run_presets(read_flight_records(spark, tables_dir), out)
    scored = presets.union_all([r.scored[a] for r in runs.values() for a in r.scored])
    return presets.write_table(scored.select(*presets.SCORED_COLUMNS), f"{out}/scored_test_flights")


def _train_side(spark: SparkSession, tables_dir: str, out: str, target: Target):
    """Encoder and (persisted training, test) vectors of one target."""
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current")
    usable = _usable(current, target)
    encoder = FormulaEncoder(target.formula).fit(usable)
    train, test = presets.encoded_split(encoder, usable)
    return encoder, train, test


def _per_target(fn, targets=TARGETS) -> list:
    """Run ``fn(target)`` for independent targets from one driver thread each."""
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        return list(pool.map(fn, targets))


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forests for the three targets, exposed as a readable node table.

    A target without training rows has no trees and gives no rows.
    """
    out = output_dir(spark, "forest_fit", tables_dir)
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current")

    def one(t: Target) -> DataFrame:
        usable = _usable(current, t)
        encoder = FormulaEncoder(t.formula).fit(usable)
        train, _ = presets.encoded_split(encoder, usable)
        mid = model_id(t, "forest")
        bundle = ModelBundle("forest", encoder, fit("forest", train))
        train.unpersist()
        folder = bundle.save(spark, f"{out}/models/{mid}")
        if bundle.model is None:
            return spark.createDataFrame([], saved_models.DESCRIBED_NODES)
        nodes = forest_node_data(spark, f"{folder}/classifier").select(F.lit(mid).alias("model_id"), "treeID", "nodeData")
        names = spark.createDataFrame([(mid, i, n) for i, n in enumerate(encoder.slot_names())],
                                      "model_id string, slot int, name string")
        return saved_models.describe_forest(nodes, names)

    return presets.write_table(presets.union_all(_per_target(one)), f"{out}/nodes")


def logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic models for the three targets: intercept and coefficient by slot.

    They are null for a target without training rows.
    """
    out = output_dir(spark, "logreg_fit", tables_dir)
    current = presets.prepare_current(read_flight_records(spark, tables_dir), f"{out}/current")

    def one(t: Target) -> DataFrame:
        usable = _usable(current, t)
        encoder = FormulaEncoder(t.formula).fit(usable)
        train, _ = presets.encoded_split(encoder, usable)
        model = fit("logreg", train)
        train.unpersist()
        return (logreg_coefficients(spark, model, encoder.slot_names())
                .select(F.lit(model_id(t, "logreg")).alias("model_id"), "name", "coefficient"))

    return presets.write_table(presets.union_all(_per_target(one)), f"{out}/coefficients")


def _save_and_reload(spark: SparkSession, tables_dir: str, job: str, algorithm: str) -> DataFrame:
    """Test flights scored by a model that was saved and loaded; null scores if no row trains."""
    out = output_dir(spark, job, tables_dir)
    encoder, train, test = _train_side(spark, tables_dir, out, DEPARTURE_DELAY)
    model = fit(algorithm, train)
    train.unpersist()
    ModelBundle(algorithm, encoder, model).save(spark, f"{out}/model")
    reloaded = ModelBundle.load(spark, f"{out}/model").model
    if reloaded is None:
        return presets.write_table(score(None, test, ["FLIGHT_ID"]).select("FLIGHT_ID", "probability_1", "prediction"),
                                   f"{out}/scores")
    # Both models score in one pass; the second's columns take names of their own.
    again = reloaded.setRawPredictionCol("_raw").setProbabilityCol("_probability").setPredictionCol("_prediction")
    both = again.transform(model.transform(test))
    p, q = class1_probability(F.col("probability")), class1_probability(F.col("_probability"))
    checked = both.select("FLIGHT_ID", q.alias("probability_1"), F.when(q > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                          (p.eqNullSafe(q) & (F.col("prediction") == F.col("_prediction"))).alias("same"))
    checked = presets.write_table(checked, f"{out}/scores")
    mismatched = checked.where(~F.col("same")).count()
    if mismatched:
        raise AssertionError(f"{mismatched} test flights scored differently after reloading the model")
    return checked.drop("same")


def forest_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the departure-delay forest, reload it, and score test flights with it."""
    return _save_and_reload(spark, tables_dir, "forest_save", "forest")


def logreg_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the departure-delay logistic model, reload it, and score test flights."""
    return _save_and_reload(spark, tables_dir, "logreg_save", "logreg")


def model_bundle_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save encoder and logistic model as one unit; reload it to score raw upcoming flights."""
    out = output_dir(spark, "model_bundle_save", tables_dir)
    encoder, train, _ = _train_side(spark, tables_dir, out, DEPARTURE_DELAY)
    ModelBundle("logreg", encoder, fit("logreg", train)) \
        .save(spark, f"{out}/bundle")
    train.unpersist()
    bundle = ModelBundle.load(spark, f"{out}/bundle")
    schedule = _schedule(spark, tables_dir, list(DEPARTURE_DELAY.formula.terms))
    return bundle.score_raw(schedule, ["FLIGHT_ID"]).select("FLIGHT_ID", "probability_1", "prediction")


def score_scheduled_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic models of the three targets score every upcoming flight."""
    out = output_dir(spark, "score_scheduled_flights", tables_dir)
    runs = presets.run_presets(read_flight_records(spark, tables_dir), out, algorithms=("logreg",))
    bundles = {col: ModelBundle.load(spark, f"{out}/models/{model_id(r.target, 'logreg')}")
               for col, r in runs.items()}
    schedule = presets.write_table(_schedule(spark, tables_dir, SCHEDULE_MODEL_COLUMNS), f"{out}/schedule")
    return presets.write_table(scoring.score_upcoming(bundles, schedule), f"{out}/predictions")


# ---------------------------------------------------------------------------
# Saved model tables

def forest_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split and leaf of the saved forests, with slot names."""
    return saved_models.describe_forest(read_forest_nodes(spark, tables_dir), read_model_slots(spark, tables_dir))


def forest_tree_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes, leaves, depth and root rows of each saved tree."""
    return saved_models.tree_shape(read_forest_nodes(spark, tables_dir))


def forest_split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which slots the saved forests split on, how often, with how much gain."""
    return saved_models.split_summary(read_forest_nodes(spark, tables_dir), read_model_slots(spark, tables_dir))


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved models with target, algorithm, slot and tree counts."""
    return saved_models.model_catalog(read_model_slots(spark, tables_dir), read_forest_nodes(spark, tables_dir))


def forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming flights scored by walking the saved forests."""
    schedule = _schedule(spark, tables_dir, SCHEDULE_MODEL_COLUMNS)
    return saved_models.score_forests(schedule, ["FLIGHT_ID"], read_forest_nodes(spark, tables_dir),
                                      read_model_slots(spark, tables_dir))


def logreg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming flights scored with the saved logistic coefficients."""
    scorers = saved_models.logreg_scorers(read_model_slots(spark, tables_dir))
    schedule = _schedule(spark, tables_dir, SCHEDULE_MODEL_COLUMNS)
    return saved_models.score_with_models(schedule, ["FLIGHT_ID"], scorers)


def prediction_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model column moves an upcoming flight's logistic scores from the average flight's."""
    schedule = _schedule(spark, tables_dir, SCHEDULE_MODEL_COLUMNS)
    return saved_models.prediction_reasons(schedule, ["FLIGHT_ID"], read_model_slots(spark, tables_dir))


# ---------------------------------------------------------------------------
# Streams

def stream_flight_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current flight table kept up to date from a stream of deliveries."""
    out = progress_dir(spark, "stream_flight_merge", tables_dir, "flight_records")
    streams.flight_merge_stream(spark, stream_path(tables_dir, "flight_records"), out)
    return streams.read_merged_flights(spark, out)


def stream_score_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest prediction per upcoming flight from a stream of publications."""
    out = progress_dir(spark, "stream_score_flights", tables_dir, "scheduled_flights")
    model = saved_models.load_slot_models(read_model_slots(spark, tables_dir),
                                          ["departure_delay_logreg"])["departure_delay_logreg"]
    streams.score_stream(spark, stream_path(tables_dir, "scheduled_flights"), model, out)
    return streams.read_stream_scores(spark, out)


def stream_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running confusion cells and accuracy per run over a stream of scores."""
    out = progress_dir(spark, "stream_confusion_counts", tables_dir, "scored_flights")
    streams.confusion_stream(spark, stream_path(tables_dir, "scored_flights"), out)
    return streams.read_confusion(spark, out)


def stream_outcome_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's accuracy by flight outcomes that arrive and are corrected after the scores."""
    folders = [progress_dir(spark, f"stream_outcome_accuracy/{t}", tables_dir, t) for t in ("scored_flights", "flight_records")]
    out = output_dir(spark, "stream_outcome_accuracy", "\n".join(folders))  # a replaced table of either kind starts anew
    streams.outcome_stream(spark, *(stream_path(tables_dir, t) for t in ("scored_flights", "flight_records")), out)
    return streams.read_outcome_accuracy(spark, out)


def stream_validate_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of rule-breaking deliveries, checked as they stream in."""
    out = progress_dir(spark, "stream_validate_flights", tables_dir, "flight_records")
    streams.validate_stream(spark, stream_path(tables_dir, "flight_records"), out)
    return streams.read_stream_quarantine(spark, out)
