"""The streaming jobs.  Each ``*_stream`` function runs a stream over the
input available now, resuming from ``<out_dir>/checkpoint``, and a matching
``read_*`` function returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import binarize
from contrail.operators.current_table import merge_current, read_current
from contrail.operators.evaluate import RUN, accuracy_pct, cell_counts, cells_from_counts, positive_label
from contrail.operators.validate import broken_rules
from contrail.plans.saved_models import SlotModel
from contrail.schema import CSV_LINE_SCHEMA, FLIGHT_SCHEMA, RECORD_SCHEMA, SCHEDULE_SCHEMA, SCORED_SCHEMA, TARGETS_BY_COLUMN
from contrail.session import path_exists
from contrail.sources.csv_lines import accepted_rows, classify, rejected_lines
from contrail.streaming.runner import (
    file_stream,
    for_each_batch,
    read_batches,
    run,
    write_batch,
)

ACCEPTED_SCHEMA = T.StructType(list(CSV_LINE_SCHEMA.fields[:2]) + list(FLIGHT_SCHEMA.fields))
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("n_fields", T.IntegerType()),
    T.StructField("bad_column", T.StringType()), T.StructField("line", T.StringType()),
])
VIOLATION_SCHEMA = T.StructType([
    T.StructField("FLIGHT_ID", T.LongType()), T.StructField("INGESTED_AT", T.TimestampType()),
    T.StructField("rule", T.StringType()),
])
PREDICTION_SCHEMA = T.StructType([
    T.StructField("FLIGHT_ID", T.LongType()), T.StructField("PUBLISHED_AT", T.TimestampType()),
    T.StructField("probability_1", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("algorithm", T.StringType()),
    *[T.StructField(n, T.LongType()) for n in ("n00", "n01", "n10", "n11", "n_scored")],
])


# -- CSV export lines -> typed table + quarantine ---------------------------

def csv_ingest_stream(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Parse landed export lines as they arrive; append accepted rows and
    rejected lines, each batch written once however often it is replayed."""
    lines = file_stream(spark, source, CSV_LINE_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch)
        write_batch(accepted_rows(classified), f"{out_dir}/accepted", batch_id)
        write_batch(rejected_lines(classified), f"{out_dir}/quarantine", batch_id)

    run(lines.writeStream.foreachBatch(for_each_batch(sink)), f"{out_dir}/checkpoint")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/accepted", ACCEPTED_SCHEMA)


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


# -- keyed upserts ----------------------------------------------------------

def upsert_stream(rows: DataFrame, key: str, order: str, out_dir: str) -> None:
    """Merge every micro-batch into the current table at ``<out_dir>/current``.

    No state is kept beside the table: an older, repeated or replayed row changes
    nothing there, however late it comes.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_current(batch, f"{out_dir}/current", key, order)

    run(rows.writeStream.foreachBatch(for_each_batch(sink)), f"{out_dir}/checkpoint")


def flight_merge_stream(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    records = file_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger)
    upsert_stream(records.select(*RECORD_SCHEMA.fieldNames()), "FLIGHT_ID", "INGESTED_AT", out_dir)


def read_merged_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, f"{out_dir}/current", RECORD_SCHEMA)


def score_stream(spark: SparkSession, source: str, model: SlotModel, out_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Score publications with a logistic slot model as they arrive and keep
    the latest publication's prediction per flight."""
    schedule = file_stream(spark, source, SCHEDULE_SCHEMA, max_files_per_trigger)
    known = model.known_condition()
    p1 = F.when(known, model.probability())
    scored = schedule.select(
        "FLIGHT_ID", "PUBLISHED_AT", p1.alias("probability_1"),
        F.when(p1.isNotNull(), F.when(p1 > 0.5, 1.0).otherwise(0.0)).alias("prediction"))
    upsert_stream(scored, "FLIGHT_ID", "PUBLISHED_AT", out_dir)


def read_stream_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, f"{out_dir}/current", PREDICTION_SCHEMA)


# -- running confusion counts -------------------------------------------------

def confusion_stream(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Running n(label, prediction) counts per run; state is one row per run.

    Each batch rewrites the small running table in full, which is idempotent.
    """
    scored = file_stream(spark, source, SCORED_SCHEMA, max_files_per_trigger)
    counts = cell_counts(scored)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(*COUNTS_SCHEMA.fieldNames()).coalesce(1).write.mode("overwrite") \
            .parquet(f"{out_dir}/counts")

    run(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{out_dir}/checkpoint")


def read_confusion(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = (spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_dir}/counts")
              if path_exists(spark, f"{out_dir}/counts") else spark.createDataFrame([], COUNTS_SCHEMA))
    cells = counts.select(*RUN, *cells_from_counts(positive_label()), "n_scored")
    return cells.select(*RUN, "tp", "fp", "fn", "tn", "n_scored",
                        accuracy_pct(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("accuracy_pct"))


# -- scores judged by outcomes that arrive later ---------------------------------

SCORE_SCHEMA = T.StructType([
    T.StructField("score_key", T.StringType()), *[SCORED_SCHEMA[c] for c in ("FLIGHT_ID", *RUN, "label", "prediction", "scored_at")]])
OUTCOME_SCHEMA = T.StructType([RECORD_SCHEMA[c] for c in ("FLIGHT_ID", "INGESTED_AT", *TARGETS_BY_COLUMN)])


def outcome_stream(spark: SparkSession, scores: str, deliveries: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Keep one row per score and the latest outcome of every flight, whichever comes first."""
    scored = file_stream(spark, scores, SCORED_SCHEMA, max_files_per_trigger)
    keyed = scored.withColumn("score_key", F.concat_ws("/", "FLIGHT_ID", *RUN)).select(*SCORE_SCHEMA.fieldNames())
    upsert_stream(keyed, "score_key", "scored_at", f"{out_dir}/scores")
    landed = file_stream(spark, deliveries, RECORD_SCHEMA, max_files_per_trigger)
    upsert_stream(landed.select(*OUTCOME_SCHEMA.fieldNames()), "FLIGHT_ID", "INGESTED_AT", f"{out_dir}/outcomes")


def read_outcome_accuracy(spark: SparkSession, out_dir: str) -> DataFrame:
    """Confusion cells per run by the outcomes known now; scores without one are open."""
    scores = read_current(spark, f"{out_dir}/scores/current", SCORE_SCHEMA)
    outcomes = read_current(spark, f"{out_dir}/outcomes/current", OUTCOME_SCHEMA)
    outcome = F.coalesce(*(F.when(F.col("target") == c, F.col(c)) for c in TARGETS_BY_COLUMN)).cast("double")
    judged = scores.join(outcomes, "FLIGHT_ID", "left").select(
        *RUN, "label", outcome.alias("outcome"), binarize("prediction").alias("predicted"), positive_label().alias("positive"),
        F.coalesce(outcome.isin(0.0, 1.0) & F.col("prediction").isNotNull(), F.lit(False)).alias("closed"))
    true, found = F.col("outcome") == F.col("positive"), F.col("predicted") == F.col("positive")
    cells = {"tp": true & found, "fp": ~true & found, "fn": true & ~found, "tn": ~true & ~found,
             "n_corrected": F.col("label") != F.col("outcome")}
    return judged.groupBy(*RUN).agg(
        F.count("*").alias("n_scored"), F.count_if(~F.col("closed")).alias("n_open"),
        *(F.count_if(F.col("closed") & c).alias(n) for n, c in cells.items())).withColumn(
        "accuracy_pct", accuracy_pct(*map(F.col, ("tp", "fp", "fn", "tn"))))


# -- validation with quarantine ------------------------------------------------

def validate_stream(spark: SparkSession, source: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Check deliveries as they arrive.

    Violations go into the quarantine, which is read without repeats;
    deliveries that break no rule are passed on unchanged to ``clean``.
    """
    records = file_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger)
    flagged = records.select(*RECORD_SCHEMA.fieldNames(), broken_rules().alias("_rules"))
    violations = flagged.where(F.size("_rules") > 0).select(
        "FLIGHT_ID", "INGESTED_AT", F.explode("_rules").alias("rule"))

    def quarantine_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/quarantine", batch_id)

    def clean_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/clean", batch_id)

    run(violations.writeStream.outputMode("append").foreachBatch(quarantine_sink),
        f"{out_dir}/checkpoint_quarantine")
    clean = flagged.where(F.size("_rules") == 0).drop("_rules")
    run(clean.writeStream.foreachBatch(clean_sink), f"{out_dir}/checkpoint_clean")


def read_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", VIOLATION_SCHEMA).distinct()


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/clean", RECORD_SCHEMA)
