"""Evaluation of scored rows: binarize, split into right and wrong, count per
label, confusion cells, the two-row matrix and accuracy.

A *run* is one (target, algorithm) pair.  With ``n(l, b)`` the rows of a run
whose label is ``l``, whose binarized prediction is ``b`` and whose
prediction is not null (NaN counts as present), the cells for a positive
label ``pos`` and the other label ``neg`` are::

    tp = n(pos, pos)   fp = n(neg, pos)
    fn = n(pos, neg)   tn = n(neg, neg)

All cells of every run come from one aggregation pass (conditional counts),
so evaluating six runs costs one scan and one small shuffle of partial
counts, instead of one job per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import binarize
from contrail.schema import TARGETS

RUN = ["target", "algorithm"]
THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def positive_label(target: Column | None = None) -> Column:
    """The positive class of a target column: 1 for cancellations, 0 for delays.

    A target outside the known three takes class 1.
    """
    target = F.col("target") if target is None else target
    expr = None
    for t in TARGETS:
        cond = target == F.lit(t.column)
        expr = F.when(cond, F.lit(t.positive_label)) if expr is None else expr.when(cond, F.lit(t.positive_label))
    return expr.otherwise(F.lit(1.0)).cast("double")


def with_binarized(scored: DataFrame, threshold: float = 0.5,
                   prediction: str = "prediction", out: str = "binarized_prediction") -> DataFrame:
    """Add ``out``: 1.0 when ``prediction`` > threshold, else 0.0 (null/NaN give 0.0)."""
    return scored.withColumn(out, binarize(F.col(prediction), threshold))


EVAL_COLUMNS = ["FLIGHT_ID", "target", "algorithm", "label", "prediction", "binarized_prediction"]


def binarized_rows(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    return with_binarized(scored.select("FLIGHT_ID", "target", "algorithm", "label", "prediction"),
                          threshold).select(*EVAL_COLUMNS)


def misclassified(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with a non-null label that differs from the binarized prediction."""
    rows = binarized_rows(scored, threshold)
    return rows.where(F.col("label").isNotNull() & (F.col("label") != F.col("binarized_prediction")))


def correct(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with a non-null label equal to the binarized prediction."""
    rows = binarized_rows(scored, threshold)
    return rows.where(F.col("label").isNotNull() & (F.col("label") == F.col("binarized_prediction")))


def errors_by_label(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Misclassified rows per run and true label; counts non-null predictions."""
    return (misclassified(scored, threshold)
            .groupBy(*RUN, "label")
            .agg(F.count("prediction").alias("Errors")))


def correct_by_label(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Correct rows per run and true label; counts non-null predictions."""
    return (correct(scored, threshold)
            .groupBy(*RUN, "label")
            .agg(F.count("prediction").alias("Correct")))


def select_count_for_label(counts: DataFrame, label: float = 0.0, column: str = "Errors") -> DataFrame:
    """The count of one label per run: zero or one row per run."""
    return counts.where(F.col("label") == F.lit(label)).select(*RUN, column)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def errors_for_labels(scored: DataFrame, labels: tuple[float, ...] = (0.0, 1.0),
                      threshold: float = 0.5) -> DataFrame:
    """Errors per run for each of ``labels``, zero when a label has none.

    Every run present in the input gets one row per label.  One aggregation
    computes all labels' counts; ``inline`` then lays them out as rows.
    """
    b = binarize(F.col("prediction"), threshold)
    present = F.col("prediction").isNotNull()
    aggs = [_count_if((F.col("label") == F.lit(v)) & (b != F.lit(v)) & present).alias(f"e{i}")
            for i, v in enumerate(labels)]
    per_run = scored.groupBy(*RUN).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(v).cast("double").alias("label"),
                              F.col(f"e{i}").alias("Errors")) for i, v in enumerate(labels)])
    return per_run.select(*RUN, F.inline(rows))


def cell_counts(scored: DataFrame, group: list[str] | None = None, threshold: float = 0.5,
                score: Column | None = None, require_prediction: bool = True) -> DataFrame:
    """``n00, n01, n10, n11`` (label, binarized prediction) and ``n_scored`` per group."""
    group = RUN if group is None else group
    score = F.col("prediction") if score is None else score
    b = binarize(score, threshold)
    ok = score.isNotNull() if require_prediction else F.lit(True)
    lab = F.col("label")
    return scored.groupBy(*group).agg(
        _count_if(ok & (lab == 0.0) & (b == 0.0)).alias("n00"),
        _count_if(ok & (lab == 0.0) & (b == 1.0)).alias("n01"),
        _count_if(ok & (lab == 1.0) & (b == 0.0)).alias("n10"),
        _count_if(ok & (lab == 1.0) & (b == 1.0)).alias("n11"),
        F.count(F.lit(1)).alias("n_scored"),
    )


def cells_from_counts(pos: Column) -> list[Column]:
    """tp, fp, fn, tn from the n-columns, for positive label ``pos`` (0 or 1)."""
    one = pos == F.lit(1.0)

    def pick(if_one: str, if_zero: str) -> Column:
        return F.when(one, F.col(if_one)).otherwise(F.col(if_zero)).cast("bigint")

    return [
        pick("n11", "n00").alias("tp"),
        pick("n01", "n10").alias("fp"),
        pick("n10", "n01").alias("fn"),
        pick("n00", "n11").alias("tn"),
    ]


def accuracy_pct(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """100 * (tp + tn) / (tp + fp + fn + tn); null when there is no row."""
    total = tp + fp + fn + tn
    return F.when(total > 0, (tp + tn).cast("double") * F.lit(100.0) / total.cast("double"))


def confusion_counts(scored: DataFrame, positive: float | None = None, threshold: float = 0.5,
                     group: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn per run; ``positive=None`` uses each target's own class."""
    group = RUN if group is None else group
    pos = positive_label() if positive is None else F.lit(float(positive))
    counts = cell_counts(scored, group, threshold)
    return counts.select(*group, *cells_from_counts(pos))


def confusion_matrix(cells: DataFrame, group: list[str] | None = None,
                     positive: Column | None = None) -> DataFrame:
    """The two-row matrix per run: ``(tp, fp)`` then ``(fn, tn)``, as doubles.

    ``y_is_0`` holds the actual positives and ``y_is_1`` the actual
    negatives, so for cancellations (positive class 1) the names read the
    wrong way round; the layout is kept for compatibility with existing
    consumers, and ``predicted_label`` keys each row.
    """
    group = RUN if group is None else group
    pos = positive_label() if positive is None else positive
    neg = F.lit(1.0) - pos
    rows = F.array(
        F.struct(pos.alias("predicted_label"), F.col("tp").cast("double").alias("y_is_0"),
                 F.col("fp").cast("double").alias("y_is_1")),
        F.struct(neg.alias("predicted_label"), F.col("fn").cast("double").alias("y_is_0"),
                 F.col("tn").cast("double").alias("y_is_1")),
    )
    return cells.select(*group, F.inline(rows))


def write_matrices(matrix: DataFrame, path: str) -> None:
    """Write each run's matrix rows to ``path/target=<t>/algorithm=<a>``.

    The whole output is replaced, so folders of runs that the input no longer has
    go too; one write job covers every run.
    """
    (matrix.repartition(*RUN)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*RUN)
     .parquet(path))


def accuracy(cells: DataFrame, group: list[str] | None = None) -> DataFrame:
    group = RUN if group is None else group
    return cells.select(*group, accuracy_pct(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
                        .alias("accuracy_pct"))


def evaluation_report(scored: DataFrame, threshold: float = 0.5,
                      group: list[str] | None = None) -> DataFrame:
    """Cells with each target's positive class, rows scored and accuracy, per run."""
    group = RUN if group is None else group
    counts = cell_counts(scored, group, threshold)
    cells = counts.select(*group, *cells_from_counts(positive_label()), "n_scored")
    return cells.select(
        *group, "tp", "fp", "fn", "tn", F.col("n_scored").cast("bigint"),
        accuracy_pct(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("accuracy_pct"),
    )


def run_report(scored: DataFrame, target: str, algorithm: str) -> DataFrame:
    """The :func:`evaluation_report` row of one run, also when it has no rows."""
    counts = cell_counts(scored, []).select(F.lit(target).alias("target"), F.lit(algorithm).alias("algorithm"), "*")
    cells = counts.select(*RUN, *cells_from_counts(positive_label()), "n_scored")
    return cells.withColumn("accuracy_pct", accuracy_pct(*map(F.col, ("tp", "fp", "fn", "tn"))))


def probability_threshold_counts(scored: DataFrame,
                                 thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Cells and accuracy per run when class-1 probability is cut at each threshold.

    One pass computes 4 counts per threshold for every run; the thresholds
    become rows afterwards, so the input is never multiplied by the number of
    thresholds.
    """
    p1 = F.col("probability").getItem(1)
    lab = F.col("label")
    aggs = []
    for i, t in enumerate(thresholds):
        b = F.when(p1 > F.lit(t), 1.0).otherwise(0.0)
        aggs += [
            _count_if((lab == 0.0) & (b == 0.0)).alias(f"n00_{i}"),
            _count_if((lab == 0.0) & (b == 1.0)).alias(f"n01_{i}"),
            _count_if((lab == 1.0) & (b == 0.0)).alias(f"n10_{i}"),
            _count_if((lab == 1.0) & (b == 1.0)).alias(f"n11_{i}"),
        ]
    per_run = scored.groupBy(*RUN).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"),
                 *[F.col(f"{n}_{i}").alias(n) for n in ("n00", "n01", "n10", "n11")])
        for i, t in enumerate(thresholds)
    ])
    long = per_run.select(*RUN, F.inline(rows))
    cells = long.select(*RUN, "threshold", *cells_from_counts(positive_label()))
    return cells.select(*RUN, "threshold", "tp", "fp", "fn", "tn",
                        accuracy_pct(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
                        .alias("accuracy_pct"))


def with_current_flight(scored: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Attach columns of each scored flight's current delivery (inner join).

    Both sides are large at scale, so this is a shuffle join on FLIGHT_ID;
    the current table is already one row per flight, so the join cannot fan
    out, and adaptive execution splits a skewed key.
    """
    return scored.join(current.select("FLIGHT_ID", *columns), "FLIGHT_ID", "inner")


def accuracy_by_airline(scored: DataFrame, current: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Cells and accuracy per run and carrier of the scored flight."""
    joined = with_current_flight(scored.select("FLIGHT_ID", *RUN, "label", "prediction"),
                                 current, ["AIRLINE"])
    group = [*RUN, "AIRLINE"]
    counts = cell_counts(joined, group, threshold)
    cells = counts.select(*group, *cells_from_counts(positive_label()))
    return cells.select(*group, "tp", "fp", "fn", "tn",
                        accuracy_pct(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
                        .alias("accuracy_pct"))


DETAIL_COLUMNS = ["MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE"]


def misclassified_detail(scored: DataFrame, current: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Misclassified scored rows with the flight's carrier, route, time and month."""
    wrong = misclassified(scored, threshold).drop("prediction")
    return with_current_flight(wrong, current, DETAIL_COLUMNS).select(
        "FLIGHT_ID", *RUN, "label", "binarized_prediction", *DETAIL_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB statements over the raw ``scored_flights`` (and ``flight_records``)
# tables that state the same results; the test-suite compares against them.

_B = "CAST(CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1.0 ELSE 0.0 END AS DOUBLE)"
_POS = ("CAST(CASE target WHEN 'CANCELLED' THEN 1.0 WHEN 'DEPARTURE_DELAY_INDEX' THEN 0.0 "
        "WHEN 'ARRIVAL_DELAY_INDEX' THEN 0.0 ELSE 1.0 END AS DOUBLE)")
_BIN = f"SELECT FLIGHT_ID, target, algorithm, label, prediction, {_B} AS binarized_prediction FROM scored_flights"

BINARIZE_SQL = _BIN
MISCLASSIFIED_SQL = f"SELECT * FROM ({_BIN}) WHERE label IS NOT NULL AND label <> binarized_prediction"
CORRECT_SQL = f"SELECT * FROM ({_BIN}) WHERE label IS NOT NULL AND label = binarized_prediction"
ERRORS_BY_LABEL_SQL = (f"SELECT target, algorithm, label, CAST(count(prediction) AS BIGINT) AS Errors "
                       f"FROM ({MISCLASSIFIED_SQL}) GROUP BY ALL")
CORRECT_BY_LABEL_SQL = (f"SELECT target, algorithm, label, CAST(count(prediction) AS BIGINT) AS Correct "
                        f"FROM ({CORRECT_SQL}) GROUP BY ALL")
SELECT_COUNT_FOR_LABEL_SQL = f"SELECT target, algorithm, Errors FROM ({ERRORS_BY_LABEL_SQL}) WHERE label = 0.0"
FIRST_VALUE_OR_ZERO_SQL = f"""
WITH runs AS (SELECT DISTINCT target, algorithm FROM scored_flights),
labels AS (SELECT CAST(v AS DOUBLE) AS label FROM (VALUES (0.0), (1.0)) t(v))
SELECT r.target, r.algorithm, l.label, CAST(coalesce(e.Errors, 0) AS BIGINT) AS Errors
FROM runs r CROSS JOIN labels l
LEFT JOIN ({ERRORS_BY_LABEL_SQL}) e
  ON e.target = r.target AND e.algorithm = r.algorithm AND e.label = l.label
"""

_N = f"""
SELECT target, algorithm,
  count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND {_B} = 0) AS n00,
  count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND {_B} = 1) AS n01,
  count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND {_B} = 0) AS n10,
  count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND {_B} = 1) AS n11,
  count(*) AS n_scored, {_POS} AS pos
FROM scored_flights GROUP BY target, algorithm
"""


def _cells_sql(pos: str) -> str:
    return f"""
SELECT target, algorithm,
  CAST(CASE WHEN {pos} = 1 THEN n11 ELSE n00 END AS BIGINT) AS tp,
  CAST(CASE WHEN {pos} = 1 THEN n01 ELSE n10 END AS BIGINT) AS fp,
  CAST(CASE WHEN {pos} = 1 THEN n10 ELSE n01 END AS BIGINT) AS fn,
  CAST(CASE WHEN {pos} = 1 THEN n00 ELSE n11 END AS BIGINT) AS tn,
  CAST(n_scored AS BIGINT) AS n_scored, pos
FROM ({_N})
"""


_ACC = ("CASE WHEN tp + fp + fn + tn > 0 THEN CAST(tp + tn AS DOUBLE) * 100.0 "
        "/ CAST(tp + fp + fn + tn AS DOUBLE) END")

CONFUSION_POS1_SQL = f"SELECT target, algorithm, tp, fp, fn, tn FROM ({_cells_sql('1')})"
CONFUSION_POS0_SQL = f"SELECT target, algorithm, tp, fp, fn, tn FROM ({_cells_sql('0')})"
CONFUSION_MATRIX_SQL = f"""
SELECT target, algorithm, pos AS predicted_label, CAST(tp AS DOUBLE) AS y_is_0, CAST(fp AS DOUBLE) AS y_is_1
FROM ({_cells_sql('pos')})
UNION ALL
SELECT target, algorithm, 1.0 - pos, CAST(fn AS DOUBLE), CAST(tn AS DOUBLE) FROM ({_cells_sql('pos')})
"""
ACCURACY_SQL = f"SELECT target, algorithm, {_ACC} AS accuracy_pct FROM ({_cells_sql('pos')})"
EVALUATION_REPORT_SQL = (f"SELECT target, algorithm, tp, fp, fn, tn, n_scored, {_ACC} AS accuracy_pct "
                         f"FROM ({_cells_sql('pos')})")

THRESHOLD_COUNTS_SQL = f"""
WITH t AS (SELECT CAST(v AS DOUBLE) AS threshold FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5),
                                                              (0.6), (0.7), (0.8), (0.9)) x(v)),
s AS (SELECT target, algorithm, label, probability[2] AS p1, {_POS} AS pos FROM scored_flights),
n AS (
  SELECT target, algorithm, threshold, any_value(pos) AS pos,
    count(*) FILTER (WHERE label = 0 AND NOT coalesce(p1 > threshold, false)) AS n00,
    count(*) FILTER (WHERE label = 0 AND coalesce(p1 > threshold, false)) AS n01,
    count(*) FILTER (WHERE label = 1 AND NOT coalesce(p1 > threshold, false)) AS n10,
    count(*) FILTER (WHERE label = 1 AND coalesce(p1 > threshold, false)) AS n11
  FROM s CROSS JOIN t GROUP BY target, algorithm, threshold),
c AS (
  SELECT target, algorithm, threshold,
    CAST(CASE WHEN pos = 1 THEN n11 ELSE n00 END AS BIGINT) AS tp,
    CAST(CASE WHEN pos = 1 THEN n01 ELSE n10 END AS BIGINT) AS fp,
    CAST(CASE WHEN pos = 1 THEN n10 ELSE n01 END AS BIGINT) AS fn,
    CAST(CASE WHEN pos = 1 THEN n00 ELSE n11 END AS BIGINT) AS tn
  FROM n)
SELECT target, algorithm, threshold, tp, fp, fn, tn, {_ACC} AS accuracy_pct FROM c
"""

_CURRENT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY INGESTED_AT DESC) AS rn
  FROM flight_records) WHERE rn = 1
"""

ACCURACY_BY_AIRLINE_SQL = f"""
WITH j AS (
  SELECT s.target, s.algorithm, f.AIRLINE, s.label, s.prediction, {_B.replace('prediction', 's.prediction')} AS b,
         {_POS.replace('target', 's.target')} AS pos
  FROM scored_flights s JOIN ({_CURRENT}) f ON s.FLIGHT_ID = f.FLIGHT_ID),
n AS (
  SELECT target, algorithm, AIRLINE, any_value(pos) AS pos,
    count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND b = 0) AS n00,
    count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND b = 1) AS n01,
    count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND b = 0) AS n10,
    count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND b = 1) AS n11
  FROM j GROUP BY target, algorithm, AIRLINE),
c AS (
  SELECT target, algorithm, AIRLINE,
    CAST(CASE WHEN pos = 1 THEN n11 ELSE n00 END AS BIGINT) AS tp,
    CAST(CASE WHEN pos = 1 THEN n01 ELSE n10 END AS BIGINT) AS fp,
    CAST(CASE WHEN pos = 1 THEN n10 ELSE n01 END AS BIGINT) AS fn,
    CAST(CASE WHEN pos = 1 THEN n00 ELSE n11 END AS BIGINT) AS tn
  FROM n)
SELECT target, algorithm, AIRLINE, tp, fp, fn, tn, {_ACC} AS accuracy_pct FROM c
"""

MISCLASSIFIED_DETAIL_SQL = f"""
SELECT m.FLIGHT_ID, m.target, m.algorithm, m.label, m.binarized_prediction,
       f.MONTH, f.AIRLINE, f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT, f.SCHEDULED_DEPARTURE
FROM ({MISCLASSIFIED_SQL}) m JOIN ({_CURRENT}) f ON m.FLIGHT_ID = f.FLIGHT_ID
"""

# Logged scores judged by each flight's latest delivered outcome.
OUTCOME_ACCURACY_SQL = """
WITH s AS (SELECT DISTINCT ON (FLIGHT_ID, target, algorithm) * FROM scored_flights),
r AS (SELECT DISTINCT ON (FLIGHT_ID) * FROM flight_records ORDER BY FLIGHT_ID, INGESTED_AT DESC),
j AS (SELECT s.target, s.algorithm, s.label, s.prediction IS NOT NULL AND o IN (0, 1) AS closed, o,
             CASE WHEN s.prediction > 0.5 AND NOT isnan(s.prediction) THEN 1 ELSE 0 END AS p,
             CASE WHEN s.target = 'CANCELLED' THEN 1 ELSE 0 END AS pos
      FROM (SELECT s.*, CASE s.target WHEN 'CANCELLED' THEN r.CANCELLED WHEN 'DEPARTURE_DELAY_INDEX' THEN r.DEPARTURE_DELAY_INDEX
                        WHEN 'ARRIVAL_DELAY_INDEX' THEN r.ARRIVAL_DELAY_INDEX END AS o
            FROM s LEFT JOIN r USING (FLIGHT_ID)) s),
c AS (SELECT target, algorithm, count(*) AS n_scored, count(*) FILTER (closed IS NOT true) AS n_open,
             count(*) FILTER (closed AND o = pos AND p = pos) AS tp, count(*) FILTER (closed AND o <> pos AND p = pos) AS fp,
             count(*) FILTER (closed AND o = pos AND p <> pos) AS fn, count(*) FILTER (closed AND o <> pos AND p <> pos) AS tn,
             count(*) FILTER (closed AND label <> o) AS n_corrected
      FROM j GROUP BY 1, 2)
SELECT *, 100.0 * (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy_pct FROM c
"""
