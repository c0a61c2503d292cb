"""Models from CSV files, retrained models, reasons for scores, and outcomes that arrive late."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import deliveries, evaluate
from contrail.plans.models import ModelBundle
from tests.oracle import assert_matches

TEXTS = ["a,b", 'say "hi"', '"', '""', "two\nlines", "old\rmac", "dos\r\nend", " blanks ", "\t", "back\\slash", '\\"', "\\", "#x", "é　ö",
         "NA", "'", ",", "\n", "x\x00y", None]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_model_input_equals_sql(spark, tables, name):
    assert_matches(jobs.model_input_file(spark, tables[name]), tables[name], deliveries.MODEL_INPUT_SQL)


def test_codes_are_cleaned(spark):
    codes = {"Ａｂ ": "AB", "　sfo\t": "SFO", "straße": "STRAßE", "12345": "12345"}
    rows = spark.createDataFrame([(c,) for c in codes], "c string").select("c", deliveries.clean_code(F.col("c")))
    assert dict(map(tuple, rows.collect())) == codes


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_late_outcomes_equal_sql_and_restart(spark, tables, name):
    for _ in range(2):
        assert_matches(jobs.stream_outcome_accuracy(spark, tables[name]), tables[name], evaluate.OUTCOME_ACCURACY_SQL)


def test_only_better_models_are_promoted(spark, tables):
    rows = jobs.retrain_and_promote(spark, tables["sf0.001"]).collect()
    out = jobs.output_dir(spark, "retrain_and_promote", tables["sf0.001"])
    assert len({r.model_id for r in rows}) == 6
    for r in rows:
        assert r.n_compared > 0 and r.promoted == (None not in (r.auc_new, r.auc_saved) and r.auc_new > r.auc_saved)
        assert (ModelBundle.load(spark, f"{out}/models/{r.model_id}") is not None) == r.promoted
