"""Streams stop and restart from saved progress without losing or doubling rows.

Each test feeds a table to a stream as ordered chunk files: half of them,
then the rest, and then replays the last micro-batch by removing its commit
marker (as after a crash between writing output and committing).  The final
table must equal the batch result over the whole table.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from contrail.operators import deliveries, evaluate, validate
from contrail.sources import csv_lines
from contrail.streaming import jobs as streams
from tests.oracle import assert_matches

CHUNKS = 4


def stage(spark, table: str, scratch: str) -> tuple[str, list[str]]:
    """Split a table into ordered single-file chunks; return the source folder
    and the chunk files (not yet visible to the stream)."""
    src, parked = f"{scratch}/source", f"{scratch}/parked"
    os.makedirs(src)
    df = spark.read.parquet(table).withColumn("_row", F.monotonically_increasing_id())
    bounds = df.agg(F.min("_row"), F.max("_row")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // CHUNKS + 1
    files = []
    for i in range(CHUNKS):
        part = df.where((F.col("_row") >= lo + i * step) & (F.col("_row") < lo + (i + 1) * step)).drop("_row")
        part.coalesce(1).write.parquet(f"{parked}/{i}")
        files.append(glob.glob(f"{parked}/{i}/*.parquet")[0])
    return src, files


def release(files: list[str], src: str, first: int = 0) -> None:
    for i, f in enumerate(files, start=first):
        shutil.copy(f, f"{src}/chunk-{i:03d}.parquet")


def drop_last_commit(checkpoint: str) -> None:
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    sidecar = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(sidecar):
        os.remove(sidecar)


def run_in_steps(spark, table, scratch, start, checkpoint_names=("checkpoint",)):
    src, files = stage(spark, table, scratch)
    out = f"{scratch}/out"
    release(files[:2], src)
    start(src, out)
    release(files[2:], src, first=2)
    start(src, out)
    for name in checkpoint_names:
        drop_last_commit(f"{out}/{name}")
    start(src, out)
    return out


def test_csv_ingest_stream(spark, tables, scratch):
    d = tables["odd"]
    out = run_in_steps(spark, f"{d}/flight_csv_lines.parquet", scratch,
                       lambda s, o: streams.csv_ingest_stream(spark, s, o, max_files_per_trigger=1))
    assert_matches(streams.read_ingested(spark, out), d, csv_lines.CSV_INGEST_SQL)
    assert_matches(streams.read_ingest_quarantine(spark, out), d, csv_lines.CSV_QUARANTINE_SQL)


def test_flight_merge_stream(spark, tables, scratch):
    d = tables["odd"]
    out = run_in_steps(spark, f"{d}/flight_records.parquet", scratch,
                       lambda s, o: streams.flight_merge_stream(spark, s, o, max_files_per_trigger=1))
    assert_matches(streams.read_merged_flights(spark, out), d, deliveries.CURRENT_FLIGHTS_SQL)


def test_validate_stream(spark, tables, scratch):
    d = tables["odd"]
    out = run_in_steps(spark, f"{d}/flight_records.parquet", scratch,
                       lambda s, o: streams.validate_stream(spark, s, o, max_files_per_trigger=1),
                       ("checkpoint_quarantine", "checkpoint_clean"))
    assert_matches(streams.read_stream_quarantine(spark, out), d, validate.VALIDATE_SQL)
    n_records = spark.read.parquet(f"{d}/flight_records.parquet").count()
    flagged = spark.read.parquet(f"{d}/flight_records.parquet").where(F.size(validate.broken_rules()) > 0).count()
    assert streams.read_clean(spark, out).count() == n_records - flagged


def test_confusion_stream(spark, tables, scratch):
    d = tables["odd"]
    out = run_in_steps(spark, f"{d}/scored_flights.parquet", scratch,
                       lambda s, o: streams.confusion_stream(spark, s, o, max_files_per_trigger=1))
    assert_matches(streams.read_confusion(spark, out), d, evaluate.EVALUATION_REPORT_SQL)


@pytest.mark.parametrize("name", ["stream_flight_merge", "stream_confusion_counts"])
def test_stream_jobs_rerun_unchanged(spark, tables, name):
    from contrail import jobs

    first = sorted(getattr(jobs, name)(spark, tables["sf0.001"]).collect())
    second = sorted(getattr(jobs, name)(spark, tables["sf0.001"]).collect())
    assert first == second
