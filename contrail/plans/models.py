"""Classifier training, scoring and persistence on top of Spark MLlib.

The logistic solver is MLlib's own and forests are trained from counts; all fitted
models are MLlib's.  This module fixes their settings, feeds them the encoded vectors,
and reads fitted models back as tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from threading import Lock

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.forests import train_forest, train_forests
from contrail.plans.formula import FittedEncoder
from contrail.session import complete_folders

# Java string hash of the forest estimator's class name; the seed every
# saved forest of the project was trained with.
FOREST_SEED = 207336481

FOREST_PARAMS = dict(
    numTrees=20, maxDepth=5, maxBins=32, impurity="gini", featureSubsetStrategy="auto",
    subsamplingRate=1.0, minInstancesPerNode=1, minInfoGain=0.0, bootstrap=True,
    seed=FOREST_SEED,
)
#: Settings that a forest trained from counts may change.
COUNTED = {"numTrees", "maxDepth", "maxBins", "seed", "minInstancesPerNode", "minInfoGain"}
#: The chance that a logistic model leaves to a label it never saw.
OTHER_LABEL = 1e-4
LOGREG_PARAMS = dict(
    family="auto", regParam=0.0, elasticNetParam=0.0, maxIter=100, tol=1e-6,
    fitIntercept=True, standardization=True, threshold=0.5, aggregationDepth=2,
)
#: Held by the thread whose logistic model is being solved.
SOLVING = Lock()

def fit_forest(train: DataFrame, **overrides) -> RandomForestClassificationModel:
    """A forest with the project's settings; MLlib trains it if other things than its size, bins or seed change."""
    params = {**FOREST_PARAMS, **overrides}
    if {k for k in params if params[k] != FOREST_PARAMS.get(k)} <= COUNTED:
        return train_forest(train, params)
    return RandomForestClassifier(featuresCol="features", labelCol="label", **params).fit(train)


def fit_forests_by_fold(train: DataFrame, fold: Column, left_out: list[int], **sizes) -> list[RandomForestClassificationModel]:
    """A forest for each number of ``left_out``, trained on the rows with another ``fold``."""
    return train_forests(train, {**FOREST_PARAMS, **sizes}, fold, left_out)


def fit_logreg(train: DataFrame, **overrides) -> LogisticRegressionModel:
    """A logistic model with the project's settings.

    The solver keeps all training rows in memory and passes over them up to a hundred times,
    so threads take turns: rows of several models might not fit and would be read from disk each time.
    """
    params = {**LOGREG_PARAMS, **overrides}
    with SOLVING:
        return LogisticRegression(featuresCol="features", labelCol="label", **params).fit(train)


def constant_logreg(label: float, slots: int, spark: SparkSession) -> LogisticRegressionModel:
    """A logistic model that gives ``label`` to every row, with all values finite.

    It is fitted to two rows without features, of which the one with the other label
    weighs next to nothing.
    """
    nothing = Vectors.sparse(slots, [])
    rows = spark.createDataFrame([(nothing, label, 1 - OTHER_LABEL), (nothing, 1 - label, OTHER_LABEL)],
                                 T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()),
                                               T.StructField("weight", T.DoubleType())]))
    return fit_logreg(rows, weightCol="weight")


def fit(algorithm: str, train: DataFrame, **overrides):
    """A classifier fitted to ``features`` and ``label``; None without any row.

    When only one label trains, no finite logistic model is the best one; the model then
    gives that label a probability of ``1 - OTHER_LABEL`` everywhere.
    """
    if algorithm not in ("forest", "logreg"):
        raise ValueError(f"unknown algorithm {algorithm!r}")
    low, high = train.agg(F.min("label"), F.max("label")).first()
    if low is None:
        return None
    if algorithm == "forest":
        return fit_forest(train, **overrides)
    if low == high:
        return constant_logreg(low, train.select("features").first()["features"].size, train.sparkSession)
    return fit_logreg(train, **overrides)


def class1_probability(prob: Column) -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return F.try_element_at(vector_to_array(prob), F.lit(2))


def score(model, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``raw_prediction``, ``probability`` (arrays),
    ``probability_1`` and ``prediction`` (1.0 when probability_1 > 0.5).

    Without a model (None) all scores are null.
    """
    if model is None:
        null = lambda kind, name: F.lit(None).cast(kind).alias(name)
        return vectors.select(*keep, null("array<double>", "raw_prediction"), null("array<double>", "probability"),
                              null("double", "probability_1"), null("double", "prediction"))
    out = model.transform(vectors)
    p1 = class1_probability(F.col("probability"))
    return out.select(
        *keep,
        vector_to_array(F.col("rawPrediction")).alias("raw_prediction"),
        vector_to_array(F.col("probability")).alias("probability"),
        p1.alias("probability_1"),
        F.when(p1 > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def load_model(algorithm: str, path: str):
    cls = RandomForestClassificationModel if algorithm == "forest" else LogisticRegressionModel
    return cls.load(path)


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Number and folder of the completely saved models under ``path``."""
    return {int(name.split("-")[0]): name for name in sorted(complete_folders(spark, path, "encoder"))}


@dataclass
class ModelBundle:
    """An encoder and its classifier saved and loaded as one unit, so raw
    flight rows can be scored after reloading.

    ``model`` is None when there was nothing to train on; all scores are then null.
    """

    algorithm: str
    encoder: FittedEncoder
    model: object

    def save(self, spark: SparkSession, path: str) -> str:
        """Make this the current model of ``path``; returns the folder it is in.

        Every saved model has a numbered folder of its own, whose encoder is written
        last.  A save that stops halfway leaves the earlier model in place, and
        whoever is reading that one can finish.  Earlier folders stay until their owner
        removes them.
        """
        folder = f"{path}/{max(_versions(spark, path), default=0) + 1:09d}-{uuid.uuid4().hex}"
        if self.model is not None:
            self.model.save(f"{folder}/classifier")
        self.encoder.save(spark, f"{folder}/encoder", {"algorithm": self.algorithm, "trained": self.model is not None})
        return folder

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle | None:
        """The current model of ``path``, None if none was ever saved there."""
        versions = _versions(spark, path)
        if not versions:
            return None
        folder = f"{path}/{versions[max(versions)]}"
        meta = FittedEncoder.read_meta(spark, f"{folder}/encoder")
        model = load_model(meta["algorithm"], f"{folder}/classifier") if meta["trained"] else None
        return cls(meta["algorithm"], FittedEncoder.load(spark, f"{folder}/encoder"), model)

    def score_raw(self, rows: DataFrame, keep: list[str], skip_unknown: bool = True) -> DataFrame:
        """Score raw rows.  Rows with a null term or an unknown level are
        skipped, or (``skip_unknown=False``) kept with null scores."""
        known = self.encoder.known_condition()
        vectors = self.encoder.to_vectors(rows.where(known), keep, with_label=False)
        scored = score(self.model, vectors, keep).select(*keep, "probability_1", "prediction")
        if skip_unknown:
            return scored
        unknown = rows.where(~known).select(
            *keep, F.lit(None).cast("double").alias("probability_1"),
            F.lit(None).cast("double").alias("prediction"))
        return scored.unionByName(unknown)


def forest_node_data(spark: SparkSession, model_path: str) -> DataFrame:
    """The node table of a saved forest: ``treeID`` and ``nodeData``."""
    return spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData")


def logreg_coefficients(spark: SparkSession, model: LogisticRegressionModel | None,
                        slot_names: list[str]) -> DataFrame:
    """``(name, coefficient)`` per slot plus ``(intercept)``; size = slot count.

    Without a model (None) the coefficients are null.
    """
    values = [None] * (len(slot_names) + 1) if model is None else [*model.coefficients.toArray().tolist(), float(model.intercept)]
    rows = list(zip([*slot_names, "(intercept)"], values, strict=True))
    return spark.createDataFrame(rows, "name string, coefficient double")
