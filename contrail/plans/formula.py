"""Formula encoding: ``label ~ a + b + ...`` into a feature array and label.

String terms are one-hot encoded over their *levels*: the distinct values
seen when fitting, most rows first, ties by ascending code point, text
compared exactly.  The last level is dropped (it is the all-zeros row), so a
term with ``k`` levels takes ``k - 1`` slots.  Numeric terms pass through
unscaled.  Slots follow term order.

Fitting counts levels with one distributed aggregate over all string terms
(an unpivot, then ``groupBy(term, level)`` with map-side combining).  What becomes
of the levels depends on who needs them:

* :class:`LevelDictionary` keeps them as a stored table and encodes rows by a join
  with it, so a column may have any number of levels.
* :class:`FormulaEncoder` brings them to the driver as part of a model, whose
  coefficients have the same size, and writes MLlib vectors a batch of rows at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import TARGETS, Formula

# Binary label metadata: classifiers then always see two classes, even when
# a training sample happens to hold only one.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}

LEVEL_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("level", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), False),
    T.StructField("level_index", T.IntegerType(), False),
])


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, level, n_rows, level_index, dropped)`` for string ``columns``.

    Nulls are never levels.  ``level_index`` orders levels by descending
    count, then ascending code point (Spark compares strings by UTF-8 bytes,
    which is code point order); the last level of a column is ``dropped``.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], LEVEL_SCHEMA).withColumn("dropped", F.lit(True))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("p")).select("p.column", "p.level").where(F.col("level").isNotNull())
    counts = pairs.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    by_col = Window.partitionBy("column")
    ranked = counts.withColumn(
        "level_index",
        (F.row_number().over(by_col.orderBy(F.col("n_rows").desc(), F.col("level").asc())) - 1).cast("int"),
    )
    return ranked.withColumn("dropped", F.col("level_index") == F.max("level_index").over(by_col))


def _vector_writer(terms: list[tuple[str, list[str] | None]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns the last columns of record batches, one per term, into one of sparse vectors.

    Terms come with their levels, or None for a number.
    """
    widths = [len(levels) - 1 if levels else 1 for _, levels in terms]
    starts = list(accumulate(widths, initial=0))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [levels and pa.array(levels, pa.string()) for _, levels in terms]
        for batch in batches:
            n, n_kept = batch.num_rows, batch.num_columns - len(terms)
            slots, values = np.zeros((n, len(terms)), dtype=np.int32), np.ones((n, len(terms)))
            filled = np.zeros((n, len(terms)), dtype=bool)
            for i, (term, levels) in enumerate(terms):
                found = batch.column(n_kept + i)
                if levels:
                    found = pc.index_in(found, value_set=known[i])
                if found.null_count:
                    raise ValueError(f"{term} has a null or a value that is not a level")
                found = found.to_numpy(zero_copy_only=False)
                if levels:
                    slots[:, i], filled[:, i] = starts[i] + found, found < widths[i]
                else:
                    slots[:, i], values[:, i], filled[:, i] = starts[i], found, found != 0
            ends = pa.array(np.append(0, np.cumsum(filled.sum(axis=1))), pa.int32())
            vectors = pa.StructArray.from_arrays(
                [pa.array(np.zeros(n, dtype=np.int8)), pa.array(np.full(n, starts[-1], dtype=np.int32)),
                 pa.ListArray.from_arrays(ends, pa.array(slots[filled])), pa.ListArray.from_arrays(ends, pa.array(values[filled]))],
                ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], vectors], [*batch.schema.names[:n_kept], "features"])

    return write


@dataclass
class FittedEncoder:
    """A fitted formula: the ordered levels of every string term."""

    formula: Formula
    levels: dict[str, list[str]] = field(default_factory=dict)

    # -- slots -------------------------------------------------------------
    def slot_names(self) -> list[str]:
        names: list[str] = []
        for term in self.formula.terms:
            if term in self.levels:
                names += [f"{term}_{v}" for v in self.levels[term][:-1]]
            else:
                names.append(term)
        return names

    @property
    def num_slots(self) -> int:
        return len(self.slot_names())

    # -- expressions ---------------------------------------------------------
    def known_condition(self) -> Column:
        """True when every term is non-null and every string value is a level."""
        cond = F.lit(True)
        for term in self.formula.terms:
            c = F.col(term)
            cond = cond & c.isNotNull()
            if term in self.levels:
                cond = cond & c.isin(*self.levels[term])
        return F.coalesce(cond, F.lit(False))

    def label(self) -> Column:
        return F.col(self.formula.label).cast("double")

    # -- MLlib vectors -------------------------------------------------------
    def to_vectors(self, df: DataFrame, keep: list[str] | None = None, with_label: bool = True) -> DataFrame:
        """``keep`` columns, ``features`` (sparse MLlib vector) and ``label`` (double).

        Rows must be usable (non-null terms, known levels); others are an error.
        A term with a single level has no slot and takes no part.  The features carry
        no attribute metadata, so tree learners treat every slot as a continuous
        feature (a split at 0.5 for a one-hot slot).
        """
        keep = keep or []
        labels = [self.label().alias("label")] if with_label else []
        terms = [t for t in self.formula.terms if t not in self.levels or len(self.levels[t]) > 1]
        rows = df.select(*keep, *labels, *(
            F.col(t).cast("string" if t in self.levels else "double").alias(f"_term_{t}") for t in terms))
        kept = [T.StructField(f.name, f.dataType) for f in rows.schema[:len(keep) + len(labels)]]
        vectors = rows.mapInArrow(_vector_writer([(t, self.levels.get(t)) for t in terms]),
                                  T.StructType([*kept, T.StructField("features", VectorUDT())]))
        return vectors.select(*keep, "features", *(F.col("label").alias("label", metadata=BINARY_LABEL) for _ in labels))

    # -- persistence ---------------------------------------------------------
    def save(self, spark: SparkSession, path: str, extra: dict | None = None) -> None:
        """Write the encoder as one small Parquet table: its levels, with the
        formula (and any ``extra`` settings) as JSON on every row."""
        meta = json.dumps({"label": self.formula.label, "terms": list(self.formula.terms),
                           "string_terms": list(self.levels.keys()), **(extra or {})})
        rows = [(t, v, i, meta) for t, vs in self.levels.items() for i, v in enumerate(vs)]
        if not rows:
            rows = [(None, None, None, meta)]
        spark.createDataFrame(rows, "column string, level string, level_index int, formula string") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def read_meta(spark: SparkSession, path: str) -> dict:
        return json.loads(spark.read.parquet(path).select("formula").first()["formula"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedEncoder:
        rows = spark.read.parquet(path).collect()
        meta = json.loads(rows[0]["formula"])
        formula = Formula(meta["label"], tuple(meta["terms"]))
        levels: dict[str, list[str]] = {t: [] for t in meta["string_terms"]}
        for r in sorted((r for r in rows if r["column"] is not None),
                        key=lambda r: (r["column"], r["level_index"])):
            levels[r["column"]].append(r["level"])
        return cls(formula, levels)


class FormulaEncoder:
    """Fits a :class:`FittedEncoder` for a formula on a DataFrame."""

    def __init__(self, formula: Formula):
        self.formula = formula

    def string_terms(self, df: DataFrame) -> list[str]:
        """Terms of string type in ``df``: these are one-hot encoded."""
        types = dict(df.dtypes)
        return [t for t in self.formula.terms if types[t] == "string"]

    def level_table(self, df: DataFrame) -> DataFrame:
        return level_counts(df, self.string_terms(df))

    def fit(self, df: DataFrame) -> FittedEncoder:
        """Count levels in one distributed pass.  The levels, which are part of
        the encoder, come back to the driver; the rows do not."""
        rows = self.level_table(df).select("column", "level", "level_index").collect()
        levels: dict[str, list[str]] = {t: [] for t in self.string_terms(df)}
        for r in sorted(rows, key=lambda r: (r["column"], r["level_index"])):
            levels[r["column"]].append(r["level"])
        return FittedEncoder(self.formula, levels)


@dataclass(frozen=True)
class LevelDictionary:
    """The levels of a formula's string terms as a table, with one row per level.

    Only the number of levels of each term is known to the driver.
    """

    formula: Formula
    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, rows: DataFrame, formula: Formula, path: str) -> LevelDictionary:
        """The levels of ``rows``, written to ``path`` (replacing what is there)."""
        terms = FormulaEncoder(formula).string_terms(rows)
        level_counts(rows, terms).write.mode("overwrite").parquet(path)
        table = rows.sparkSession.read.parquet(path)
        found = {r["column"]: r["count"] for r in table.groupBy("column").count().collect()}
        return cls(formula, table, {t: found.get(t, 0) for t in terms})

    def _widths(self, keep_invalid: bool = False) -> dict[str, int]:
        """Slots of each term; the last level has one only with ``keep_invalid``."""
        return {t: max(0, self.sizes[t] - (not keep_invalid)) if t in self.sizes else 1 for t in self.formula.terms}

    def slots(self) -> DataFrame:
        """``(slot, name)`` of every slot."""
        widths = self._widths()
        starts = zip(widths, accumulate(widths.values(), initial=0), strict=False)
        terms = self.table.sparkSession.createDataFrame([(t, n) for t, n in starts if widths[t]], "column string, start int")
        return terms.join(self.table.where("not dropped"), "column", "left").select(
            (F.col("start") + F.coalesce("level_index", F.lit(0))).alias("slot"), F.concat_ws("_", "column", "level").alias("name"))

    def encode(self, rows: DataFrame, keep: list[str], keep_invalid: bool = False) -> DataFrame:
        """``keep`` columns and ``features``, the slot values as ``array<double>``.

        A row with a null or a string that is not a level is left out.  With
        ``keep_invalid`` it stays: such a string gives zeros for its term and a
        null number gives NaN.
        """
        encoded = rows.select(*dict.fromkeys([*keep, *self.formula.terms]))
        places, parts = {}, []
        for term, width in self._widths(keep_invalid).items():
            if term in self.sizes:
                level, at = f"{term}_level", f"{term}_level_index"
                own = self.table.where(F.col("column") == term).select(F.col("level").alias(level), F.col("level_index").alias(at))
                encoded = encoded.join(own, F.col(term) == F.col(level), "left" if keep_invalid else "inner")
                if width:
                    # A value without a slot (null counts as greatest) is put after the last one, where the encoder drops it.
                    place = F.least(F.col(at), F.lit(width)).cast("double")
                    places[f"{term}_place"] = place.alias(
                        f"{term}_place", metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}})
                    parts.append(f"{term}_slots")
            else:
                number = F.col(term).cast("double")
                if not keep_invalid:
                    encoded = encoded.where(number.isNotNull())
                places[f"{term}_number"] = F.coalesce(number, F.lit(float("nan"))).alias(f"{term}_number")
                parts.append(f"{term}_number")
        if not parts:
            return encoded.select(*keep, F.array().cast("array<double>").alias("features"))
        encoded = encoded.select(*keep, *places.values())
        coded = [p.removesuffix("_slots") for p in parts if p.endswith("_slots")]
        if coded:
            encoded = OneHotEncoder(inputCols=[f"{t}_place" for t in coded], outputCols=[f"{t}_slots" for t in coded]).fit(encoded).transform(encoded)
        # Vectors hold the filled slots only and are written out at the end, at once for all terms.
        vectors = VectorAssembler(inputCols=parts, outputCol="_assembled", handleInvalid="keep").transform(encoded)
        return vectors.select(*keep, vector_to_array("_assembled").alias("features"))


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables stating the same results.

def _usable_sql(target) -> str:
    conds = [f"{c} IS NOT NULL" for c in target.formula.terms] + [f"{target.column} IN (0, 1)"]
    return " AND ".join(conds)


_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY INGESTED_AT DESC) AS rn
  FROM flight_records) WHERE rn = 1
"""


def _levels_sql(target) -> str:
    parts = [f"SELECT '{t}' AS \"column\", {t} AS level, count(*) AS n_rows FROM u GROUP BY {t}"
             for t in target.formula.string_terms]
    return f"""
SELECT '{target.column}' AS target, "column", level, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY n_rows DESC, level) - 1 AS INTEGER) AS level_index,
       row_number() OVER (PARTITION BY \"column\" ORDER BY n_rows DESC, level)
         = count(*) OVER (PARTITION BY \"column\") AS dropped
FROM (WITH u AS (SELECT * FROM ({_CURRENT_SQL}) WHERE {_usable_sql(target)})
      {' UNION ALL '.join(parts)})"""


def _slots_sql(target, keep_all_levels: bool = False) -> str:
    """(target, slot, name, term, level) in slot order for one formula."""
    pieces = []
    for pos, term in enumerate(target.formula.terms):
        if term in target.formula.string_terms:
            pieces.append(f"SELECT {pos} AS pos, level_index AS sub, '{term}_' || level AS name, "
                          f"'{term}' AS term, level FROM lv WHERE \"column\" = '{term}'"
                          + ("" if keep_all_levels else " AND NOT dropped"))
        else:
            pieces.append(f"SELECT {pos} AS pos, 0 AS sub, '{term}' AS name, '{term}' AS term, "
                          f"CAST(NULL AS VARCHAR) AS level")
    return f"""
SELECT '{target.column}' AS target,
       CAST(row_number() OVER (ORDER BY pos, sub) - 1 AS INTEGER) AS slot, name, term, level
FROM (WITH lv AS ({_levels_sql(target)}) {' UNION ALL '.join(pieces)})"""


def _term_value_sql(target, row: str = "r") -> str:
    cases = " ".join(f"WHEN '{t}' THEN {row}.{t}" for t in target.formula.string_terms)
    return f"(CASE s.term {cases} END)"


def _num_value_sql(target, row: str = "r") -> str:
    nums = [t for t in target.formula.terms if t not in target.formula.string_terms]
    cases = " ".join(f"WHEN '{t}' THEN CAST({row}.{t} AS DOUBLE)" for t in nums)
    return f"(CASE s.term {cases} END)"


def _encode_sql(target) -> str:
    return f"""
WITH s AS ({_slots_sql(target)}),
r AS (SELECT * FROM ({_CURRENT_SQL}) WHERE {_usable_sql(target)})
SELECT r.FLIGHT_ID,
       list(CASE WHEN s.level IS NULL THEN {_num_value_sql(target)}
                 WHEN {_term_value_sql(target)} = s.level THEN 1.0 ELSE 0.0 END::DOUBLE ORDER BY s.slot) AS features,
       CAST(any_value(r.{target.column}) AS DOUBLE) AS label
FROM r CROSS JOIN s GROUP BY r.FLIGHT_ID
"""


def _all_targets():
    return TARGETS


FIT_LEVELS_SQL = "\nUNION ALL\n".join(_levels_sql(t) for t in _all_targets())
SLOT_NAMES_SQL = "\nUNION ALL\n".join(
    f"SELECT target, slot, name FROM ({_slots_sql(t)})" for t in _all_targets())
ENCODE_CANCELLATION_SQL = _encode_sql(_all_targets()[0])
ENCODE_DEPARTURE_SQL = _encode_sql(_all_targets()[1])
ENCODE_ARRIVAL_SQL = _encode_sql(_all_targets()[2])

_LATEST_SCHEDULE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY PUBLISHED_AT DESC) AS rn
  FROM scheduled_flights) WHERE rn = 1
"""


def _keep_invalid_sql(target) -> str:
    nums = " ".join(f"WHEN '{t}' THEN coalesce(CAST(r.{t} AS DOUBLE), CAST('NaN' AS DOUBLE))"
                    for t in target.formula.terms if t not in target.formula.string_terms)
    return f"""
WITH s AS ({_slots_sql(target, keep_all_levels=True)}),
r AS ({_LATEST_SCHEDULE_SQL})
SELECT r.FLIGHT_ID,
       list(CASE WHEN s.level IS NULL THEN (CASE s.term {nums} END)
                 WHEN {_term_value_sql(target)} = s.level THEN 1.0 ELSE 0.0 END::DOUBLE ORDER BY s.slot) AS features
FROM r CROSS JOIN s GROUP BY r.FLIGHT_ID
"""


ENCODE_KEEP_INVALID_SQL = _keep_invalid_sql(_all_targets()[1])

UNSEEN_LEVELS_SQL = f"""
WITH sched AS ({_LATEST_SCHEDULE_SQL}),
s AS (SELECT 'AIRLINE' AS "column", AIRLINE AS value FROM sched
      UNION ALL SELECT 'ORIGIN_AIRPORT', ORIGIN_AIRPORT FROM sched
      UNION ALL SELECT 'DESTINATION_AIRPORT', DESTINATION_AIRPORT FROM sched),
k AS (SELECT DISTINCT 'AIRLINE' AS "column", AIRLINE AS value FROM flight_records
      UNION SELECT 'ORIGIN_AIRPORT', ORIGIN_AIRPORT FROM flight_records
      UNION SELECT 'DESTINATION_AIRPORT', DESTINATION_AIRPORT FROM flight_records)
SELECT "column", value, CAST(count(*) AS BIGINT) AS n_flights
FROM s WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k WHERE k."column" = s."column" AND k.value = s.value)
GROUP BY "column", value
"""
