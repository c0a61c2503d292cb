"""The stored table of current rows: merges, interruptions and replaced input."""

from __future__ import annotations

import os
import shutil

import pytest

from contrail import jobs
from contrail.operators import current_table
from contrail.operators.current_table import merge_current, read_current

SCHEMA = "k long, v int, x string"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def content(spark, path):
    return sorted(map(tuple, read_current(spark, path, rows(spark).schema).collect()))


def test_newest_row_wins_however_often_and_late_it_comes(spark, scratch):
    path = f"{scratch}/t"
    assert content(spark, path) == []
    first, late = rows(spark, (1, 2, "b"), (2, 1, "a"), (1, 2, "b")), rows(spark, (1, 1, "old"), (3, 1, "c"))
    for batch in (first, late, first):
        merge_current(batch, path, "k", "v")
    assert content(spark, path) == [(1, 2, "b"), (2, 1, "a"), (3, 1, "c")]


@pytest.mark.parametrize("lost", ["rows", "manifest"])
def test_stopped_merge_leaves_the_table_whole(spark, scratch, lost):
    path = f"{scratch}/t"
    merge_current(rows(spark, (1, 1, "a"), (2, 1, "b")), path, "k", "v")
    before = content(spark, path)
    merge_current(rows(spark, (1, 2, "new"), (3, 1, "c")), path, "k", "v")
    # As if the merge had stopped while it wrote: its manifest is not complete.
    os.remove(f"{path}/manifests/{2:012d}/_SUCCESS")
    if lost == "rows":
        newest = max((e.path for e in os.scandir(f"{path}/rows")), key=os.path.getmtime)
        os.remove(f"{newest}/_SUCCESS")
    assert content(spark, path) == before


def test_only_touched_buckets_are_rewritten(spark, scratch, monkeypatch):
    monkeypatch.setattr(current_table, "BUCKET_ROWS", 10)
    path = f"{scratch}/t"
    merge_current(rows(spark, *((k, 1, "a") for k in range(500))), path, "k", "v")
    old = current_table.manifest(spark, path)
    merge_current(rows(spark, (7, 2, "b")), path, "k", "v")
    new = current_table.manifest(spark, path)
    assert new.buckets == old.buckets == 64
    assert sum(old.folders[b] != new.folders[b] for b in old.folders) == 1


def test_buckets_double_as_the_table_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(current_table, "BUCKET_ROWS", 10)
    path, want, seen = f"{scratch}/t", {}, []
    for version, keys in enumerate((range(5), range(3, 45), range(40, 300), range(7), [])):
        merge_current(rows(spark, *((k, version, "x") for k in keys)), path, "k", "v")
        want |= {k: (k, version, "x") for k in keys}
        assert content(spark, path) == sorted(want.values())
        found = current_table.manifest(spark, path)
        assert sum(found.n_rows.values()) == len(want)
        seen.append(found.buckets)
    assert seen == [1, 8, 32, 32, 32]


def test_replaced_table_gives_new_results(spark, tables, scratch):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    counts = []
    for source in ("sf0.001", "odd"):
        for name in ("scored_flights", "flight_records"):
            shutil.copyfile(f"{tables[source]}/{name}.parquet", f"{folder}/{name}.parquet")
        got = sorted(jobs.stream_confusion_counts(spark, folder).collect())
        assert got == sorted(jobs.evaluation_report(spark, folder).select(*jobs.stream_confusion_counts(spark, folder).columns).collect())
        counts.append(jobs.flight_records_current(spark, folder).count())
        assert counts[-1] == spark.read.parquet(f"{folder}/flight_records.parquet").select("FLIGHT_ID").distinct().count()
    assert counts[0] != counts[1]


def test_matrices_of_runs_that_left_the_input_are_not_read(spark, tables, scratch):
    folder = f"{scratch}/tables"
    scored = spark.read.parquet(f"{tables['sf0.001']}/scored_flights.parquet")
    for keep, n in (("true", 12), ("algorithm = 'forest'", 6)):
        scored.where(keep).write.mode("overwrite").parquet(f"{folder}/scored_flights.parquet")
        spark.catalog.refreshByPath(folder)
        assert jobs.parquet_sink_overwrite(spark, folder).count() == n
