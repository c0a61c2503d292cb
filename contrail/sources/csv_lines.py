"""Parsing landed flight export lines into the fixed flight schema.

Export files arrive as ``(source_file, line_number, line)`` rows.  Line 1 of
every file is its header; empty lines carry nothing.  A data line is split
on commas, one pair of surrounding double quotes is removed from each
field, and fields are typed by position with :data:`FLIGHT_SCHEMA` - the
header is never used to infer or reorder columns.

Two readings are offered:

* lenient - every data line gives a row; a field that is not a valid value
  of its type becomes null on its own, missing trailing fields are null and
  extra fields are ignored (what a permissive CSV reader does);
* strict - a line is accepted only with exactly 33 fields whose integer
  fields are empty or an optional minus sign and digits within int range;
  other lines go to a quarantine table with the reason.

Everything is a per-row projection, so parsing scales with the executors
and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import strict_int, strip_quotes, with_computed
from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

NUM_FIELDS = len(FLIGHT_SCHEMA.fields)
KEY = ["source_file", "line_number"]


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _stripped_fields(line: Column) -> Column:
    return F.transform(_fields(line), strip_quotes)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not headers, not empty) with ``n_fields``, the quote-stripped
    fields as ``_fields`` and their strict integer values as ``_ints``.

    Typing all fields with two array transforms keeps the generated code
    small however many columns the schema has; a row's fields are split and
    parsed once and every output column is a cheap element lookup.
    """
    data = lines.where((F.col("line_number") != 1) & (F.col("line") != "")).select(*KEY, "line")
    split_lines = with_computed(data, "_fields", _stripped_fields(F.col("line")))
    typed = with_computed(split_lines, "_ints", F.transform("_fields", lambda x: strict_int(x)))
    return typed.select(*KEY, "line", F.size("_fields").cast("int").alias("n_fields"), "_fields", "_ints")


def typed_columns(schema: T.StructType = FLIGHT_SCHEMA) -> list[Column]:
    """The schema's columns by position; empty fields and invalid integers are null."""
    cols = []
    for i, f in enumerate(schema.fields):
        pos = F.lit(i + 1)
        if isinstance(f.dataType, T.IntegerType):
            value = F.try_element_at(F.col("_ints"), pos)
        else:
            raw = F.try_element_at(F.col("_fields"), pos)
            value = F.when(raw != "", raw).cast(f.dataType)
        cols.append(value.alias(f.name))
    return cols


def lenient_scan(lines: DataFrame, schema: T.StructType = FLIGHT_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """One typed row per data line: ``keep`` (``source_file``, ``line_number``), then the schema."""
    return parsed_lines(lines).select(*(KEY if keep is None else keep), *typed_columns(schema))


def first_bad_integer(schema: T.StructType = FLIGHT_SCHEMA) -> Column:
    """Name of the first integer field that is non-empty and not a valid int."""
    positions = [i + 1 for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.IntegerType)]

    def bad_at(p: Column) -> Column:
        raw = F.try_element_at(F.col("_fields"), p)
        return F.when((raw != "") & F.try_element_at(F.col("_ints"), p).isNull(), p)

    flagged = F.filter(F.transform(F.array(*[F.lit(p) for p in positions]), bad_at), lambda p: p.isNotNull())
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    return F.try_element_at(names, F.array_min(flagged))


def classify(lines: DataFrame, schema: T.StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Parsed data lines with ``reason`` (null when accepted) and ``bad_column``."""
    n = len(schema.fields)
    bad = F.col("_bad")
    return with_computed(parsed_lines(lines), "_bad", first_bad_integer(schema)).select(
        *KEY, "line", "n_fields", "_fields", "_ints",
        F.when(F.col("n_fields") != n, F.lit("field_count"))
         .when(bad.isNotNull(), F.lit("bad_integer")).alias("reason"),
        F.when(F.col("n_fields") == n, bad).alias("bad_column"),
    )


def accepted_rows(classified: DataFrame, schema: T.StructType = FLIGHT_SCHEMA) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*KEY, *typed_columns(schema))


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        *KEY, "reason", "n_fields", "bad_column", "line")


def write_classified(classified: DataFrame, path: str, schema: T.StructType = FLIGHT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected lines in one pass, each to a folder of its own; read both back."""
    outcome = F.when(F.col("reason").isNull(), "flights").otherwise("quarantine")
    rows = classified.select(*KEY, *typed_columns(schema), "reason", "n_fields", "bad_column",
                             F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), outcome.alias("outcome"))
    rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = classified.sparkSession.read.schema(rows.schema).parquet(path)
    return (written.where("outcome = 'flights'").select(*KEY, *schema.fieldNames()),
            written.where("outcome = 'quarantine'").select(*KEY, "reason", "n_fields", "bad_column", "line"))


def strict_scan(lines: DataFrame, schema: T.StructType = FLIGHT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined lines with reasons)."""
    classified = classify(lines, schema)
    return accepted_rows(classified, schema), rejected_lines(classified)


def header_check(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Per file: whether line 1 names the schema's columns in order (case ignored),
    and the first 1-based position where it does not."""
    names = FLIGHT_COLUMNS if names is None else names
    header = lines.where(F.col("line_number") == 1).select(
        "source_file", F.transform(_fields(F.col("line")), lambda x: F.upper(strip_quotes(x))).alias("h"))
    n = len(names)
    mismatch = [
        F.when(F.coalesce(F.try_element_at(F.col("h"), F.lit(i + 1)) != F.lit(name.upper()), F.lit(True)),
               F.lit(i + 1))
        for i, name in enumerate(names)
    ]
    first = F.coalesce(*mismatch, F.when(F.size("h") > n, F.lit(n + 1)))
    return header.select(
        "source_file",
        first.isNull().alias("header_ok"),
        first.cast("int").alias("first_mismatch"),
    )


# DuckDB statements stating the same results over ``flight_csv_lines``.
def _sql_field(i: int) -> str:
    f = f"f[{i + 1}]"
    stripped = (f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
                f"THEN {f}[2:length({f}) - 1] ELSE {f} END")
    return f"nullif({stripped}, '')"


def _sql_int(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') AND TRY_CAST({expr} AS BIGINT) "
            f"BETWEEN -2147483648 AND 2147483647 THEN CAST({expr} AS INTEGER) END")


def _sql_typed() -> str:
    cols = []
    for i, f in enumerate(FLIGHT_SCHEMA.fields):
        v = _sql_field(i)
        cols.append(f"{_sql_int(v) if isinstance(f.dataType, T.IntegerType) else v} AS {f.name}")
    return ",\n  ".join(cols)


def _sql_bad() -> str:
    parts = []
    for i, f in enumerate(FLIGHT_SCHEMA.fields):
        if isinstance(f.dataType, T.IntegerType):
            v = _sql_field(i)
            parts.append(f"CASE WHEN {v} IS NOT NULL AND ({_sql_int(v)}) IS NULL THEN '{f.name}' END")
    return "coalesce(" + ", ".join(parts) + ")"


_DATA = ("SELECT source_file, line_number, line, string_split(line, ',') AS f FROM flight_csv_lines "
         "WHERE line_number <> 1 AND line <> ''")

CSV_SCAN_SCHEMA_SQL = f"SELECT source_file, line_number,\n  {_sql_typed()}\nFROM ({_DATA})"

_CLASSIFIED = f"""
SELECT *, CASE WHEN n_fields <> 33 THEN 'field_count' WHEN bad IS NOT NULL THEN 'bad_integer' END AS reason
FROM (SELECT *, CAST(len(f) AS INTEGER) AS n_fields, {_sql_bad()} AS bad FROM ({_DATA}))
"""

CSV_INGEST_SQL = f"SELECT source_file, line_number,\n  {_sql_typed()}\nFROM ({_CLASSIFIED}) WHERE reason IS NULL"

CSV_QUARANTINE_SQL = f"""
SELECT source_file, line_number, reason, n_fields,
       CASE WHEN reason = 'bad_integer' THEN bad END AS bad_column, line
FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
"""

_HEADER_MISMATCH = ", ".join(
    f"CASE WHEN coalesce(upper(h[{i + 1}]) <> '{c}', true) THEN {i + 1} END" for i, c in enumerate(FLIGHT_COLUMNS))

CSV_HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT source_file,
         list_transform(string_split(line, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN x[2:length(x) - 1] ELSE x END) AS h
  FROM flight_csv_lines WHERE line_number = 1),
m AS (SELECT source_file, coalesce({_HEADER_MISMATCH}, CASE WHEN len(h) > 33 THEN 34 END) AS first FROM h)
SELECT source_file, first IS NULL AS header_ok, CAST(first AS INTEGER) AS first_mismatch FROM m
"""
