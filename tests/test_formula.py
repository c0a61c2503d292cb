"""Formula encoding: levels, slot names, feature vectors, unknown values."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import formula
from contrail.plans.formula import FormulaEncoder, LevelDictionary
from contrail.schema import Formula
from tests.oracle import assert_matches

SMALL = Formula("y", ("a", "n", "b"))
ROWS = [(0, "WN", 10, "SFO"), (1, "WN", 20, "LAX"), (0, "WN", 30, "SFO"),
        (1, "UA", 40, "DEN"), (0, "AA", 50, "SFO"), (1, "DL", 60, "LAX")]


def small_df(spark):
    return spark.createDataFrame(ROWS, "y int, a string, n int, b string")


def test_hand_sized_encoding(spark):
    enc = FormulaEncoder(SMALL).fit(small_df(spark))
    assert enc.slot_names() == ["a_WN", "a_AA", "a_DL", "n", "b_SFO", "b_LAX"]
    vectors = enc.to_vectors(small_df(spark), keep=["n"]).select("n", vector_to_array("features").alias("f"), "label")
    got = {r.n: (list(r.f), r.label) for r in vectors.collect()}
    assert got[10] == ([1, 0, 0, 10, 1, 0], 0.0)
    assert got[40] == ([0, 0, 0, 40, 0, 0], 1.0)
    assert got[60] == ([0, 0, 1, 60, 0, 1], 1.0)


def test_join_and_vector_paths_agree(spark, scratch):
    enc = FormulaEncoder(SMALL).fit(small_df(spark))
    levels = LevelDictionary.fit(small_df(spark), SMALL, f"{scratch}/levels")
    vectors = enc.to_vectors(small_df(spark), keep=["n"]).select("n", vector_to_array("features"))
    assert sorted(map(tuple, levels.encode(small_df(spark), ["n"]).collect())) == sorted(map(tuple, vectors.collect()))
    assert [r.name for r in levels.slots().orderBy("slot").collect()] == enc.slot_names()


def test_plan_does_not_grow_with_the_levels(spark, scratch):
    rows = spark.range(200_000).select(F.lit(1).alias("y"), F.concat(F.lit("v"), "id").alias("a"), F.lit(2).alias("n"), F.lit("one").alias("b"))
    levels = LevelDictionary.fit(rows, SMALL, f"{scratch}/levels")
    assert levels.sizes == {"a": 200_000, "b": 1}
    encoded = levels.encode(rows.limit(20), ["a"])
    assert len(encoded._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    # Sums and lengths only: every array has a slot for each level but the last ones, and the number.
    got = encoded.select(F.size("features"), F.aggregate("features", F.lit(0.0), lambda x, y: x + y)).distinct().collect()
    assert {n for n, _ in got} == {200_000} and {total for _, total in got} <= {2.0, 3.0}


def test_strict_encoding_skips_nulls_and_unknown_values(spark, scratch):
    levels = LevelDictionary.fit(small_df(spark), SMALL, f"{scratch}/levels")
    odd = spark.createDataFrame([(1, "WN", 1, "SFO"), (1, "ZZ", 2, "SFO"), (1, None, 3, "SFO"), (1, "WN", None, "SFO")], small_df(spark).schema)
    assert [list(r.features) for r in levels.encode(odd, []).collect()] == [[1, 0, 0, 1, 1, 0]]
    nothing = LevelDictionary.fit(small_df(spark).limit(0), SMALL, f"{scratch}/none")
    assert [r.name for r in nothing.slots().collect()] == ["n"] and nothing.encode(odd, []).count() == 0


def test_ties_by_code_point_and_exact_text(spark):
    # Equal counts: order by code point, so upper case, then lower case, then full-width forms.
    rows = [(0, "b", 1, "X"), (0, "B", 1, "X"), (0, "Ｂ", 1, "X"), (0, "B ", 1, "X"), (0, "a", 1, "X")]
    enc = FormulaEncoder(SMALL).fit(spark.createDataFrame(rows, "y int, a string, n int, b string"))
    assert enc.levels["a"] == ["B", "B ", "a", "b", "Ｂ"]
    assert enc.slot_names()[:4] == ["a_B", "a_B ", "a_a", "a_b"]


def test_keep_invalid_gives_zeros_and_nan(spark, scratch):
    levels = LevelDictionary.fit(small_df(spark), SMALL, f"{scratch}/levels")
    rows = spark.createDataFrame([(1, "ZZ", None, "SFO"), (2, None, 5, "DEN")], "FLIGHT_ID int, a string, n int, b string")
    got = {r.FLIGHT_ID: list(r.features) for r in levels.encode(rows, ["FLIGHT_ID"], keep_invalid=True).collect()}
    assert got[1][:4] == [0, 0, 0, 0] and got[1][4] != got[1][4] and got[1][5:] == [1, 0, 0]
    assert got[2] == [0, 0, 0, 0, 5, 0, 0, 1]


def test_encoder_round_trip(spark, scratch):
    enc = FormulaEncoder(SMALL).fit(small_df(spark))
    enc.save(spark, f"{scratch}/enc")
    back = formula.FittedEncoder.load(spark, f"{scratch}/enc")
    assert back.levels == enc.levels and back.formula == enc.formula


QUERIES = {
    "formula_fit_levels": (jobs.formula_fit_levels, formula.FIT_LEVELS_SQL),
    "formula_slot_names": (jobs.formula_slot_names, formula.SLOT_NAMES_SQL),
    "formula_encode_cancellation": (jobs.formula_encode_cancellation, formula.ENCODE_CANCELLATION_SQL),
    "formula_encode_departure": (jobs.formula_encode_departure, formula.ENCODE_DEPARTURE_SQL),
    "formula_encode_arrival": (jobs.formula_encode_arrival, formula.ENCODE_ARRIVAL_SQL),
    "formula_encode_keep_invalid": (jobs.formula_encode_keep_invalid, formula.ENCODE_KEEP_INVALID_SQL),
    "unseen_levels_report": (jobs.unseen_levels_report, formula.UNSEEN_LEVELS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, tables, name, scale):
    job, sql = QUERIES[name]
    assert_matches(job(spark, tables[scale]), tables[scale], sql)


def test_vector_width_is_slot_count(spark, tables):
    df = jobs.formula_encode_departure(spark, tables["sf0.001"])
    widths = {r[0] for r in df.select(F.size("features")).distinct().collect()}
    n = jobs.formula_slot_names(spark, tables["sf0.001"]).where("target = 'DEPARTURE_DELAY_INDEX'").count()
    assert widths == {n}


def test_encoding_finds_the_current_deliveries_once(spark, tables):
    files = jobs.formula_encode_cancellation(spark, tables["sf0.001"]).inputFiles()
    assert files and not any("flight_records" in f for f in files)


def test_arrays_of_terms_with_one_level_and_of_unknown_values(spark, scratch):
    schema = "k int, a string, b string, n int"
    rows = spark.createDataFrame([(1, "x", "p", 7), (2, "x", "q", 0), (3, "x", "q", -1)], schema)
    levels = LevelDictionary.fit(rows, Formula("k", ("a", "n", "b")), f"{scratch}/levels")
    assert {r.k: r.features for r in levels.encode(rows, ["k"]).collect()} == {1: [7, 0], 2: [0, 1], 3: [-1, 1]}
    odd = spark.createDataFrame([(4, "y", "p", 5), (5, None, None, 6)], schema)
    assert levels.encode(odd, ["k"]).count() == 0
    assert {r.k: r.features for r in levels.encode(odd, ["k"], keep_invalid=True).collect()} == {4: [0, 5, 0, 1], 5: [0, 6, 0, 0]}


def test_vectors_are_written_in_one_step_for_all_terms(spark):
    rows = spark.createDataFrame([("a", "x", 0, 1), ("b", "x", 7, 0), ("b", "x", 2, 0)], "A string, B string, n int, y int")
    encoder = FormulaEncoder(Formula("y", ("A", "B", "n"))).fit(rows)
    vectors = encoder.to_vectors(rows, ["n"])
    assert "UDF(" not in vectors._jdf.queryExecution().toString()
    assert {r.n: (r.features.toArray().tolist(), r.label) for r in vectors.collect()} == {
        0: ([0.0, 0.0], 1.0), 7: ([1.0, 7.0], 0.0), 2: ([1.0, 2.0], 0.0)}
    with pytest.raises(Exception, match="A has a null or a value that is not a level"):
        encoder.to_vectors(rows.withColumn("A", F.lit("c"))).collect()
