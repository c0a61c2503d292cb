"""Forests trained from counts of equal rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from contrail.plans import forests
from contrail.plans.models import FOREST_PARAMS, fit, fit_forest, fit_forests_by_fold, score


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows of 1000 slots: a number, and one of three levels, of which the second is label 1 above 5."""
    few = [(Vectors.sparse(1000, {0: float(i), 1 + 400 * level: 1.0}), float(level == 1 and i > 5)) for i in range(1, 11) for level in range(3)]
    return spark.createDataFrame(few, ["features", "label"]).crossJoin(spark.range(500)).drop("id").cache()


def test_equal_rows_are_kept_once_without_empty_slots(spark, rows):
    sample = rows.select(F.unwrap_udt("features").alias("features")).toArrow()
    bins = forests.Bins.of(sample, 1000, 31)
    found = forests._blocks(rows, rows.count(), bins, 20, 1).collect()
    assert sum(r.n_rows for r in found) == 30
    assert sum(len(r.codes) + len(r.labels) + len(r.drawn) for r in found) < 30 * 60
    drawn = np.concatenate([np.frombuffer(r.drawn, dtype=f"u{len(r.drawn) // r.n_rows // 20}") for r in found])
    assert abs(drawn.mean() - 500) < 5 and 15 < drawn.std() < 30


def test_forest_finds_a_level_and_a_number(spark, rows):
    model = fit_forest(rows, numTrees=1, maxDepth=2)
    assert model.getNumTrees == 1 and model.numFeatures == 1000
    tree = model.trees[0].toDebugString
    assert "feature 401 <= 0.5" in tree and "feature 0 <= 5.5" in tree
    assert score(model, rows, ["label"]).where("label != prediction").count() == 0


def test_forest_is_the_same_for_any_order_of_rows(spark, rows):
    debug = [fit("forest", r, numTrees=5).toDebugString.split("\n", 1)[1] for r in (rows, rows.repartition(7))]
    assert debug[0] == debug[1]


def test_counts_below_zero_and_dense_vectors(spark):
    few = spark.createDataFrame([(Vectors.dense(x, 1.0), float(x >= 0)) for x in (-2.0, -1.0, 0.0, 3.0)] * 20, ["features", "label"])
    model = fit_forest(few, numTrees=1)
    assert score(model, few, ["label"]).where("label != prediction").count() == 0
    assert FOREST_PARAMS["numTrees"] == 20


def test_forests_without_a_fold_share_their_passes(spark, monkeypatch):
    """Made-up rows: label 1 above 5, except in fold 1, whose values and labels differ."""
    few = [(Vectors.dense(float(i), 1.0), float(i > 5), 0) for i in range(1, 11)] + [(Vectors.dense(i + 0.5, 1.0), float(i < 3), 1) for i in range(1, 11)]
    rows = spark.createDataFrame(few * 20, ["features", "label", "fold"])
    passes, count = [], forests._label_counts
    monkeypatch.setattr(forests, "_label_counts", lambda *a: passes.append(1) or count(*a))
    by_fold = fit_forests_by_fold(rows, F.col("fold"), [1, 0], numTrees=1, maxDepth=2)
    assert len(passes) == 2
    assert ["feature 0 <= 5.5" in by_fold[0].toDebugString, "feature 0 <= 3.0" in by_fold[1].toDebugString] == [True, True]
    for model, own in zip(by_fold, (0, 1), strict=True):
        assert score(model, rows.where(F.col("fold") == own), ["label"]).where("label != prediction").count() == 0
