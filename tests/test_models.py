"""Training, persistence and scoring laws of the classifiers and presets."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators.split import usable_rows
from contrail.plans import presets
from contrail.plans.formula import FittedEncoder, FormulaEncoder
from contrail.plans.models import ModelBundle, fit, score
from contrail.schema import DEPARTURE_DELAY, TARGETS, Formula
from contrail.sources.tables import read_flight_records, read_scheduled_flights


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("trained"))
    current = presets.prepare_current(read_flight_records(spark, tables["sf0.001"]), f"{out}/current")
    usable = usable_rows(current, DEPARTURE_DELAY).select("FLIGHT_ID", *DEPARTURE_DELAY.formula.columns)
    encoder = FormulaEncoder(DEPARTURE_DELAY.formula).fit(usable)
    train, test = presets.encoded_split(encoder, usable)
    forest, logreg = fit("forest", train), fit("logreg", train)
    forest.write().overwrite().save(f"{out}/forest")
    yield dict(out=out, usable=usable, encoder=encoder, train=train, test=test, forest=forest, logreg=logreg)
    train.unpersist()


def slot_rows(spark, encoder, model_id, coefficients=None, intercept=None):
    rows = [(model_id, i, n, coefficients[i] if coefficients else None, intercept)
            for i, n in enumerate(encoder.slot_names())]
    rows += [(model_id, None, f"{t}_{levels[-1]}", None, intercept) for t, levels in encoder.levels.items()]
    return spark.createDataFrame(rows, "model_id string, slot int, name string, coefficient double, intercept double")


def test_forest_node_laws(spark, tables):
    nodes = jobs.forest_fit(spark, tables["sf0.001"])
    slots = jobs.formula_slot_names(spark, tables["sf0.001"])
    rows = nodes.collect()
    trees = {}
    for r in rows:
        trees.setdefault((r.model_id, r.tree), {})[r.node] = r
    assert len({m for m, _ in trees}) == 3
    assert all(sum(1 for m, _ in trees if m == model) == 20 for model in {m for m, _ in trees})
    names = {(r.target, r.name) for r in slots.collect()}
    target_of = {"cancellation_forest": "CANCELLED", "departure_delay_forest": "DEPARTURE_DELAY_INDEX",
                 "arrival_delay_forest": "ARRIVAL_DELAY_INDEX"}
    for (model, _), tree in trees.items():
        depth = {0: 0}
        for node_id in sorted(tree):
            n = tree[node_id]
            if n.left is None:
                continue
            assert (target_of[model], n.feature) in names
            if n.feature not in ("FLIGHT_NUMBER", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DISTANCE"):
                assert 0 < n.threshold < 1
            assert tree[n.left].n_rows + tree[n.right].n_rows == n.n_rows
            depth[n.left] = depth[n.right] = depth[node_id] + 1
        assert max(depth.values()) <= 5


def test_logreg_fit_laws(spark, trained):
    lr, train = trained["logreg"], trained["train"]
    assert all(math.isfinite(c) for c in lr.coefficients.toArray()) and math.isfinite(lr.intercept)
    scored = score(lr, train, ["label"])
    mean_p, share = scored.select(F.avg("probability_1"), F.avg("label")).first()
    assert abs(mean_p - share) < 1e-3


def test_save_reload_scores_identically(spark, tables):
    for job in (jobs.forest_save, jobs.logreg_save):
        rows = job(spark, tables["sf0.001"]).collect()
        assert rows and all((r.prediction == 1.0) == (r.probability_1 > 0.5) for r in rows)


def test_bundle_scores_raw_rows_after_reload(spark, trained, scratch):
    bundle = ModelBundle("logreg", trained["encoder"], trained["logreg"])
    before = bundle.score_raw(trained["usable"], ["FLIGHT_ID"])
    bundle.save(spark, f"{scratch}/bundle")
    after = ModelBundle.load(spark, f"{scratch}/bundle").score_raw(trained["usable"], ["FLIGHT_ID"])
    assert sorted(before.collect()) == sorted(after.collect())


def test_model_comparison_laws(spark, tables):
    d = tables["sf0.001"]
    rows = {(r.target, r.algorithm): r for r in jobs.model_comparison(spark, d).collect()}
    assert len(rows) == 6
    for (target, _), r in rows.items():
        assert r.tp + r.fp + r.fn + r.tn == r.n_scored
        assert r.n_scored == rows[(target, "forest")].n_scored == rows[(target, "logreg")].n_scored
        assert math.isclose(r.accuracy_pct, 100.0 * (r.tp + r.tn) / r.n_scored)
    out = jobs.output_dir(spark, "model_comparison", d)
    matrix = spark.read.parquet(f"{out}/matrices/departure_delay_logreg").collect()
    dep = rows[("DEPARTURE_DELAY_INDEX", "logreg")]
    assert sorted((m.predicted_label, m.y_is_0, m.y_is_1) for m in matrix) == [
        (0.0, dep.tp, dep.fp), (1.0, dep.fn, dep.tn)]
    saved = ModelBundle.load(spark, f"{out}/models/cancellation_forest")
    assert saved.algorithm == "forest" and saved.model.getNumTrees == 20


def test_scheduled_predictions_cover_every_flight(spark, tables):
    d = tables["sf0.001"]
    preds = jobs.score_scheduled_flights(spark, d)
    n_flights = spark.read.parquet(f"{d}/scheduled_flights.parquet").select("FLIGHT_ID").distinct().count()
    assert preds.count() == 3 * n_flights
    for r in preds.where("probability IS NOT NULL").collect():
        assert (r.prediction == 1.0) == (r.probability > 0.5)


def one_label(spark, tables, folder, label):
    """Flight deliveries with the same outcome everywhere, or none at all."""
    records = read_flight_records(spark, tables["sf0.001"])
    rows = records.limit(0) if label is None else records.withColumns(
        {t.column: F.lit(label) for t in TARGETS})
    rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/flight_records.parquet")
    read_scheduled_flights(spark, tables["sf0.001"]).write.mode("overwrite").parquet(f"{folder}/scheduled_flights.parquet")
    return folder


@pytest.mark.parametrize("label", [0, 1])
def test_the_only_label_is_always_predicted(spark, tables, scratch, label):
    folder = one_label(spark, tables, scratch, label)
    for r in jobs.model_comparison(spark, folder).collect():
        assert r.n_scored > 0 and r.accuracy_pct == 100.0
    values = [r.coefficient for r in jobs.logreg_fit(spark, folder).collect()]
    assert values and all(map(math.isfinite, values))
    p = score(fit("logreg", spark.createDataFrame([(Vectors.dense(1.0, 2.0), float(label))], ["features", "label"])),
              spark.createDataFrame([(1, Vectors.dense(9.0, -9.0))], ["id", "features"]), ["id"]).first().probability_1
    assert abs(p - label) < 1e-3


def test_an_unfinished_save_leaves_the_earlier_model(spark, trained, scratch):
    path = f"{scratch}/bundle"
    ModelBundle("logreg", trained["encoder"], trained["logreg"]).save(spark, path)
    trained["forest"].save(f"{path}/{2:09d}-stopped/classifier")
    assert ModelBundle.load(spark, path).algorithm == "logreg"
    ModelBundle("forest", trained["encoder"], None).save(spark, path)
    assert ModelBundle.load(spark, path).model is None
    assert ModelBundle.load(spark, f"{scratch}/nothing") is None


def test_training_vectors_are_on_disk_in_partitions_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(presets, "PARTITION_ROWS", 2)
    rows = spark.range(200).selectExpr("id AS FLIGHT_ID", "id % 2 AS CANCELLED", "id AS DISTANCE")
    train = presets.training_vectors(FittedEncoder(Formula("CANCELLED", ("DISTANCE",))), rows)
    assert train.rdd.getNumPartitions() == 100
    assert train.storageLevel.useDisk and not train.storageLevel.useMemory
    train.unpersist()


def test_tasks_for_current_flights_grow_with_the_deliveries(spark, scratch, monkeypatch):
    records = spark.range(400).select((F.col("id") % 200).alias("FLIGHT_ID"), F.col("id").alias("INGESTED_AT"), F.col("id").alias("v"))
    monkeypatch.setattr(presets, "TASK_DELIVERIES", 20)
    found = presets.prepare_current(records, f"{scratch}/current", ["v"])
    assert len(found.inputFiles()) == 20
    assert sorted(map(tuple, found.collect())) == [(i, i + 200) for i in range(200)]


def test_current_flights_are_shuffled_once(spark):
    records = spark.range(40).select("id", F.col("id").alias("v")).repartition(3).select(
        F.col("id").alias("FLIGHT_ID"), F.col("id").alias("INGESTED_AT"), "v").localCheckpoint()
    plan = presets.sorted_current(records, ["v"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_both_classifiers_score_the_same_stored_vectors(spark, tables, scratch, monkeypatch):
    stored, score = [], presets.score
    monkeypatch.setattr(presets, "score", lambda model, vectors, keep: stored.append(vectors.storageLevel.useDisk) or score(model, vectors, keep))
    runs = presets.run_presets(read_flight_records(spark, tables["sf0.001"]), scratch, (TARGETS[1],))
    assert stored == [True, True] and len(runs[TARGETS[1].column].scored) == 2
