"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row, however often it is read.

    The optimizer copies a plain column's expression into every filter and column that
    reads it; it does not do so with the output of a generator.
    """
    return df.select("*", F.explode(F.array(F.struct(value.alias(name)))).alias("_computed")).select(
        *df.columns, F.col(f"_computed.{name}").alias(name))


def matches_fully(c: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern``.

    Java's ``$`` also matches before a trailing line break, so the end is
    anchored with ``\\z`` to reject values such as ``"42\\n"``.
    """
    return _col(c).rlike(f"^(?:{pattern})\\z")


def binarize(c: Column | str, threshold: float = 0.5) -> Column:
    """1.0 when the value is strictly above ``threshold``, else 0.0.

    Null and NaN give 0.0 (Spark orders NaN above every number, so it is
    excluded explicitly).
    """
    c = _col(c)
    return (
        F.when(c.isNotNull() & ~F.isnan(c) & (c > F.lit(threshold)), F.lit(1.0))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def keyed_bucket(key: Column | str, seed: int = 42, buckets: int = 10000) -> Column:
    """A repeatable bucket in ``[0, buckets)`` from a row key.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    integer, modulo ``buckets``.  It depends only on the key, so every
    delivery of a flight lands on the same side of a split, whatever the
    partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def strip_quotes(c: Column | str) -> Column:
    """Remove one pair of surrounding double quotes from a field."""
    c = _col(c)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def strict_int(c: Column | str) -> Column:
    """The integer value of text that is an optional minus sign and digits
    within int range (leading zeros allowed); null for anything else."""
    c = _col(c)
    wide = F.when(matches_fully(c, "-?[0-9]+"), c.try_cast("bigint"))
    return F.when((wide >= INT_MIN) & (wide <= INT_MAX), wide.cast("int"))


def strict_int_ok(c: Column | str) -> Column:
    """True when a field is empty/null or a valid strict integer."""
    c = _col(c)
    return c.isNull() | (c == "") | strict_int(c).isNotNull()


def hhmm_ok(c: Column | str) -> Column:
    """True when a clock value is null or a valid HHMM time (00:00-23:59)."""
    c = _col(c)
    return c.isNull() | ((c >= 0) & (F.floor(c / 100) <= 23) & (c % 100 <= 59))


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float | None) -> str:
    """A Spark SQL double literal that reads back exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    value = float(value)
    if value != value or value in (float("inf"), float("-inf")):
        return f"CAST('{value}' AS DOUBLE)"
    return f"{value!r}D"


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
