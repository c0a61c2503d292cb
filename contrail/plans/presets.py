"""The six target/classifier presets and the jobs built from them.

One preset trains a classifier for one target on the training side of the
keyed split of the current flight rows, saves the encoder and classifier as
one unit, scores the held-out rows, writes the scored table, and evaluates
it into confusion cells, the two-row matrix and accuracy.

Costs are shared where the semantics allow: the current table is computed
once (one shuffle on FLIGHT_ID) and written as a narrow Parquet table that
cuts lineage; each target's encoder is fitted once and used by both
classifiers, which are therefore tested on the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.deliveries import current_flights, restrict_to_airport
from contrail.operators.evaluate import confusion_matrix, run_report
from contrail.operators.split import DEFAULT_CUT, DEFAULT_SEED, train_test, usable_condition, usable_rows
from contrail.plans.formula import FittedEncoder, FormulaEncoder
from contrail.plans.models import ModelBundle, fit, score
from contrail.schema import ALGORITHMS, FLIGHT_COLUMNS, SCORED_SCHEMA, TARGETS, Target, model_id
from contrail.sources.csv_files import read_flight_csv

# Every column any of the three formulas reads.
MODEL_COLUMNS = [
    "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE",
    "SCHEDULED_ARRIVAL", "DISTANCE", "CANCELLED", "DEPARTURE_DELAY_INDEX", "ARRIVAL_DELAY_INDEX",
]
#: Training rows of a partition, at most, about.
PARTITION_ROWS = 1 << 19
#: Deliveries of which one task finds the current ones, at most, about.
TASK_DELIVERIES = 1 << 20
REPORT_COLUMNS = ["target", "algorithm", "tp", "fp", "fn", "tn", "n_scored", "accuracy_pct"]
SCORED_COLUMNS = ["FLIGHT_ID", "target", "algorithm", "label", "raw_prediction", "probability", "prediction"]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing what is there) and read it back.

    The returned DataFrame depends only on the files, so it outlives caches
    and cuts lineage for the steps that follow.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def sorted_current(records: DataFrame, columns: list[str]) -> DataFrame:
    """The current delivery of every flight, narrowed to ``columns``.

    Finding the current deliveries leaves them hash-partitioned by FLIGHT_ID, and they
    are sorted by it, so the files do not depend on the order in which deliveries arrived.
    A large table gets more tasks than a shuffle has by default, so that none has to
    read much more than ``TASK_DELIVERIES``.
    """
    records = records.select("FLIGHT_ID", "INGESTED_AT", *columns)
    tasks = -(-records.count() // TASK_DELIVERIES)
    if tasks > int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        records = records.repartition(tasks, "FLIGHT_ID")
    return current_flights(records).drop("INGESTED_AT").sortWithinPartitions("FLIGHT_ID")


def prepare_current(records: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """The sorted current flights with ``columns`` (default: those of the models), written to ``path``."""
    return write_table(sorted_current(records, MODEL_COLUMNS if columns is None else columns), path)


@dataclass
class TargetRun:
    """Outputs of training and testing one target."""

    target: Target
    encoder: FittedEncoder
    reports: dict[str, DataFrame] = field(default_factory=dict)
    scored: dict[str, DataFrame] = field(default_factory=dict)
    bundles: dict[str, ModelBundle] = field(default_factory=dict)


def run_target(current: DataFrame, target: Target, out_dir: str,
               algorithms: tuple[str, ...] = ALGORITHMS, seed: int = DEFAULT_SEED,
               cut: int = DEFAULT_CUT, model_params: dict[str, dict] | None = None) -> TargetRun:
    """Fit the target's encoder once, then train, save, score and evaluate each
    classifier on the shared keyed split.

    Writes, per classifier, under ``out_dir``: ``models/<id>`` (encoder and
    classifier as one unit), ``scored/<id>`` (held-out rows with scores),
    ``matrices/<id>`` (two-row confusion matrix) and ``reports/<id>``.
    """
    model_params = model_params or {}
    usable = usable_rows(current, target).select("FLIGHT_ID", *target.formula.columns)
    encoder = FormulaEncoder(target.formula).fit(usable)
    train_v, test_v = encoded_split(encoder, usable, seed, cut)
    if len(algorithms) > 1:
        # Every classifier scores the same vectors.
        test_v = test_v.persist(StorageLevel.DISK_ONLY)
    run = TargetRun(target, encoder)
    try:
        _train_each(run, train_v, test_v, out_dir, algorithms, model_params)
    finally:
        train_v.unpersist()
        test_v.unpersist()
    return run


def encoded_split(encoder: FittedEncoder, usable: DataFrame, seed: int = DEFAULT_SEED,
                  cut: int = DEFAULT_CUT) -> tuple[DataFrame, DataFrame]:
    """Sparse training and test vectors of the usable rows, split by key."""
    train, test = train_test(usable, "FLIGHT_ID", seed, cut)
    return training_vectors(encoder, train), encoder.to_vectors(test, keep=["FLIGHT_ID"])


def training_vectors(encoder: FittedEncoder, train: DataFrame) -> DataFrame:
    """Sparse vectors of training rows, persisted.

    They are hash-partitioned by FLIGHT_ID and sorted within partitions, so a seeded
    forest sees the same rows in the same order on every run.  The plain columns are
    shuffled, which are smaller than the vectors.  There is a partition for each core and no
    more until they hold ``PARTITION_ROWS``, as the logistic solver starts a task per
    partition on each of its many passes.

    Vectors are kept on disk, since the solver holds its own copy of them in memory.
    """
    n = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // PARTITION_ROWS))
    return (encoder.to_vectors(train.repartition(n, "FLIGHT_ID").sortWithinPartitions("FLIGHT_ID"), keep=["FLIGHT_ID"])
            .persist(StorageLevel.DISK_ONLY))


def _train_one(run: TargetRun, algorithm: str, train_v: DataFrame, test_v: DataFrame, out_dir: str,
               params: dict) -> tuple[str, DataFrame, DataFrame, ModelBundle]:
    """Train, save, score and evaluate one classifier of a target.

    Without training rows an empty model replaces an earlier one and nothing is
    scored; the report then has zero cells and no accuracy.
    """
    spark = train_v.sparkSession
    target, encoder = run.target, run.encoder
    mid = model_id(target, algorithm)
    bundle = ModelBundle(algorithm, encoder, fit(algorithm, train_v, **params))
    bundle.save(spark, f"{out_dir}/models/{mid}")
    scored = spark.createDataFrame([], SCORED_SCHEMA).select(*SCORED_COLUMNS)
    if bundle.model is not None:
        scored = score(bundle.model, test_v, ["FLIGHT_ID", "label"]).select(
            "FLIGHT_ID", F.lit(target.column).alias("target"), F.lit(algorithm).alias("algorithm"),
            "label", "raw_prediction", "probability", "prediction")
    scored = write_table(scored, f"{out_dir}/scored/{mid}")
    report = write_table(run_report(scored, target.column, algorithm).select(*REPORT_COLUMNS).coalesce(1),
                         f"{out_dir}/reports/{mid}")
    confusion_matrix(report).select("predicted_label", "y_is_0", "y_is_1") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/matrices/{mid}")
    return algorithm, report, scored, bundle


def _train_each(run: TargetRun, train_v: DataFrame, test_v: DataFrame, out_dir: str,
                algorithms: tuple[str, ...], model_params: dict[str, dict]) -> None:
    """Both classifiers of a target read the same persisted training vectors,
    one after the other (targets already run side by side; measured, a
    second level of threads did not help)."""
    for algorithm in algorithms:
        algorithm, report, scored, bundle = _train_one(run, algorithm, train_v, test_v, out_dir,
                                                       model_params.get(algorithm, {}))
        run.reports[algorithm] = report
        run.scored[algorithm] = scored
        run.bundles[algorithm] = bundle


def run_presets(records: DataFrame, out_dir: str, targets: tuple[Target, ...] = TARGETS,
                algorithms: tuple[str, ...] = ALGORITHMS, airport: str | None = None,
                parallelism: int | None = None, **kwargs) -> dict[str, TargetRun]:
    """Run the presets for ``targets`` on one flight table.

    With ``airport``, only that airport's current flights are used, and the
    restriction happens before levels are learned.  Targets are independent,
    so their jobs are submitted from ``parallelism`` driver threads (default:
    one per target) and share the cluster, as MLlib's model tuning does.
    """
    current = prepare_current(records, f"{out_dir}/current")
    if airport is not None:
        current = restrict_to_airport(current, airport)
    return run_targets(current, out_dir, targets, algorithms, parallelism, **kwargs)


def run_targets(current: DataFrame, out_dir: str, targets: tuple[Target, ...] = TARGETS,
                algorithms: tuple[str, ...] = ALGORITHMS, parallelism: int | None = None,
                **kwargs) -> dict[str, TargetRun]:
    """Run the presets on rows that are ready as they are; ``FLIGHT_ID`` keys the split."""
    workers = parallelism or len(targets)
    if workers <= 1:
        return {t.column: run_target(current, t, out_dir, algorithms, **kwargs) for t in targets}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {t.column: pool.submit(run_target, current, t, out_dir, algorithms, **kwargs)
                   for t in targets}
        return {col: f.result() for col, f in futures.items()}


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def comparison_report(runs: dict[str, TargetRun], out_dir: str) -> DataFrame:
    """All runs' report rows side by side, written as one table."""
    reports = [r.reports[a] for r in runs.values() for a in r.reports]
    return write_table(union_all(reports).coalesce(1), f"{out_dir}/comparison")


def train_from_files(spark: SparkSession, files: str | list[str], out_dir: str) -> DataFrame:
    """All six presets trained and tested on headed CSV files; their report rows with ``n_usable``.

    The files carry no key, so rows are split by a digest of their file and values: about
    70 % train, the same ones on every run.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FLIGHT_COLUMNS]
    rows = write_table(read_flight_csv(spark, files).select(
        F.sha2(F.concat_ws(",", F.input_file_name(), *text), 256).alias("FLIGHT_ID"), *MODEL_COLUMNS), f"{out_dir}/rows")
    report = comparison_report(run_targets(rows, out_dir), out_dir)
    usable = rows.agg(*(F.count_if(usable_condition(t)).alias(t.column) for t in TARGETS)).first()
    n_usable = F.element_at(F.create_map(*(F.lit(v) for t in TARGETS for v in (t.column, usable[t.column]))), F.col("target"))
    return report.select("target", "algorithm", n_usable.cast("long").alias("n_usable"), *REPORT_COLUMNS[2:])


def preset(records: DataFrame, out_dir: str, target: Target, algorithm: str) -> DataFrame:
    """One preset's report row (target, algorithm, cells, n_scored, accuracy)."""
    runs = run_presets(records, out_dir, (target,), (algorithm,))
    return runs[target.column].reports[algorithm]
