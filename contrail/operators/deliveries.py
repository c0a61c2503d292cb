"""Steps over landed flight deliveries: current rows, repeats, lateness,
airport scope, delay labels and a repeatable preview.

A flight may be delivered several times (exact repeats and later
corrections).  The current row of a flight is its delivery with the greatest
``INGESTED_AT``; copies share that timestamp, so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schema import FLIGHT_COLUMNS, STRING_COLUMNS, TARGETS

KEY = "FLIGHT_ID"
VERSION = "INGESTED_AT"


def latest_per_key(df: DataFrame, key: str = KEY, order: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, columns unchanged.

    Uses the ``max_by`` aggregate rather than a ranking window: the
    partial aggregate keeps one row per key on the map side before the
    shuffle, so a key holding a large share of all rows never has to fit in
    one task, and exact repeats collapse before they travel.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_flights(records: DataFrame) -> DataFrame:
    """The current delivery of every flight."""
    return latest_per_key(records, KEY, VERSION)


def duplicate_report(records: DataFrame) -> DataFrame:
    """Flights delivered more than once, with row and version counts.

    Counts per (flight, version) first, so repeats are combined map-side;
    the second aggregate sees one row per version.
    """
    versions = records.groupBy(KEY, VERSION).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(KEY)
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
            F.min(VERSION).alias("first_ingested_at"),
            F.max(VERSION).alias("last_ingested_at"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            KEY,
            "n_rows",
            "n_versions",
            (F.col("n_rows") - F.col("n_versions")).alias("n_repeats"),
            "first_ingested_at",
            "last_ingested_at",
        )
    )


def flight_date(year: str = "YEAR", month: str = "MONTH", day: str = "DAY") -> Column:
    """The flight date from its integer parts; null when they form no date with a year of four digits."""
    none = F.lit(0)
    midnight = F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), none, none, none.cast("decimal(8,6)"))
    return F.when(F.col(year).between(0, 9999), midnight).cast("date")


def late_rows(records: DataFrame, max_days: int = 7) -> DataFrame:
    """Deliveries ingested more than ``max_days`` days after the flight date
    (its 00:00 UTC; computed from epoch days, so the session time zone does
    not matter)."""
    day_start_us = F.unix_date(F.col("flight_date")).cast("bigint") * F.lit(86_400_000_000)
    age_us = F.unix_micros(F.col(VERSION)) - day_start_us
    return (
        records.select(KEY, VERSION, flight_date().alias("flight_date"))
        .where(age_us > F.lit(max_days * 86_400_000_000))
        .select(
            KEY,
            VERSION,
            "flight_date",
            F.floor(age_us / F.lit(86_400_000_000)).cast("int").alias("lateness_days"),
        )
        .distinct()
    )


#: Characters with Unicode's White_Space property.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def normalize_code(c: Column) -> Column:
    """Airport/carrier code compared without surrounding white space or case.

    Trimming keeps no state between rows, unlike a regular expression: several threads
    may optimize plans that share this expression, and each folds its constants.
    """
    return F.upper(F.btrim(c, F.lit(WHITE_SPACE)))


def clean_code(c: Column) -> Column:
    """A code in ASCII capitals without surrounding white space; other characters stay."""
    wide, plain = "".join(map(chr, range(0xFF01, 0xFF5F))), "".join(map(chr, range(0x21, 0x7F)))
    trimmed = F.btrim(F.translate(c, wide, plain), F.lit(WHITE_SPACE))
    return F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def model_input(current: DataFrame, airport: str | None = None, threshold: int = 15) -> DataFrame:
    """Current flights of one airport as the models' input file has them: the 33 flight columns.

    Codes are cleaned, both delay labels derived anew, empty texts made null, and flights left out
    that lack a model value.  The default airport is the most frequent destination after cleaning.
    """
    codes = ("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    late = lambda c: F.when(F.col(c) >= threshold, 1).otherwise(0)
    rows = current.withColumns({**{c: clean_code(F.col(c)) for c in codes}, "DEPARTURE_DELAY_INDEX": late("DEPARTURE_DELAY"),
                                "ARRIVAL_DELAY_INDEX": late("ARRIVAL_DELAY")})
    rows = rows.withColumns({c: F.nullif(c, F.lit("")) for c in STRING_COLUMNS}).select(*FLIGHT_COLUMNS)
    airport = airport or most_frequent_value(rows, "DESTINATION_AIRPORT")
    needed = {c for t in TARGETS for c in t.formula.terms}
    return (rows.where((F.col("ORIGIN_AIRPORT") == airport) | (F.col("DESTINATION_AIRPORT") == airport))
            .dropna(subset=sorted(needed)).where(F.col("CANCELLED").isin(0, 1)))


def restrict_to_airport(df: DataFrame, airport: str) -> DataFrame:
    """Flights leaving from or arriving at ``airport`` (surrounding white space and case ignored)."""
    code = normalize_code(F.lit(airport))
    return df.where(
        (normalize_code(F.col("ORIGIN_AIRPORT")) == code)
        | (normalize_code(F.col("DESTINATION_AIRPORT")) == code)
    )


def most_frequent_value(df: DataFrame, column: str) -> str | None:
    """The most frequent non-null value of ``column`` (ties: smallest value).

    Returns one scalar to the driver; the counting is a distributed aggregate.
    """
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .select(column)
        .first()
    )
    return None if row is None else row[0]


def delay_index(delay: Column, threshold: int = 15) -> Column:
    """1 when the delay is at least ``threshold`` minutes, else 0 (null gives 0)."""
    return F.when(delay >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def delay_labels(records: DataFrame, threshold: int = 15) -> DataFrame:
    """Departure and arrival delay labels per delivery, from the delay minutes."""
    return records.select(
        KEY,
        VERSION,
        delay_index(F.col("DEPARTURE_DELAY"), threshold).alias("departure_delay_index"),
        delay_index(F.col("ARRIVAL_DELAY"), threshold).alias("arrival_delay_index"),
    ).distinct()


def preview(df: DataFrame, n: int = 50, order: tuple[str, ...] = (KEY, VERSION)) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


# DuckDB statements stating the same results over the raw tables.
CURRENT_FLIGHTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY INGESTED_AT DESC) AS rn
  FROM flight_records) WHERE rn = 1
"""

DUPLICATE_REPORT_SQL = """
SELECT FLIGHT_ID, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT INGESTED_AT) AS BIGINT) AS n_versions,
       CAST(count(*) - count(DISTINCT INGESTED_AT) AS BIGINT) AS n_repeats,
       min(INGESTED_AT) AS first_ingested_at, max(INGESTED_AT) AS last_ingested_at
FROM flight_records GROUP BY FLIGHT_ID HAVING count(*) >= 2
"""

LATE_ROWS_SQL = """
SELECT DISTINCT FLIGHT_ID, INGESTED_AT, make_date(YEAR, MONTH, DAY) AS flight_date,
       CAST(floor((epoch_us(INGESTED_AT) - epoch_us(CAST(make_date(YEAR, MONTH, DAY) AS TIMESTAMPTZ)))
                  / 86400000000) AS INTEGER) AS lateness_days
FROM flight_records
WHERE epoch_us(INGESTED_AT) - epoch_us(CAST(make_date(YEAR, MONTH, DAY) AS TIMESTAMPTZ)) > 7 * 86400000000
"""

RESTRICT_TO_AIRPORT_SQL = """
WITH hub AS (
  SELECT DESTINATION_AIRPORT AS code FROM flight_records WHERE DESTINATION_AIRPORT IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT f.* FROM flight_records f, hub
WHERE upper(trim(f.ORIGIN_AIRPORT)) = upper(trim(hub.code))
   OR upper(trim(f.DESTINATION_AIRPORT)) = upper(trim(hub.code))
"""

DELAY_LABELS_SQL = """
SELECT DISTINCT FLIGHT_ID, INGESTED_AT,
       CAST(CASE WHEN DEPARTURE_DELAY >= 15 THEN 1 ELSE 0 END AS INTEGER) AS departure_delay_index,
       CAST(CASE WHEN ARRIVAL_DELAY >= 15 THEN 1 ELSE 0 END AS INTEGER) AS arrival_delay_index
FROM flight_records
"""

PREVIEW_SQL = """
SELECT * FROM flight_records ORDER BY FLIGHT_ID, INGESTED_AT LIMIT 50
"""


_SQL_SPACE = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)
_SQL_WIDE, _SQL_PLAIN = (" || ".join(f"chr({i})" for i in r) for r in (range(0xFF01, 0xFF5F), range(0x21, 0x7F)))


def _clean_sql(column: str) -> str:
    return (f"nullif(translate(trim(translate({column}, {_SQL_WIDE}, {_SQL_PLAIN}), {_SQL_SPACE}), "
            f"'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS {column}")


MODEL_INPUT_SQL = f"""
WITH cleaned AS (
  SELECT * REPLACE ({", ".join(map(_clean_sql, ("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")))},
                    nullif(TAIL_NUMBER, '') AS TAIL_NUMBER,
                    CASE WHEN DEPARTURE_DELAY >= 15 THEN 1 ELSE 0 END AS DEPARTURE_DELAY_INDEX,
                    CASE WHEN ARRIVAL_DELAY >= 15 THEN 1 ELSE 0 END AS ARRIVAL_DELAY_INDEX)
  FROM ({CURRENT_FLIGHTS_SQL})),
airport AS (SELECT DESTINATION_AIRPORT AS code FROM cleaned WHERE DESTINATION_AIRPORT IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT {", ".join(FLIGHT_COLUMNS)} FROM cleaned, airport
WHERE (ORIGIN_AIRPORT = code OR DESTINATION_AIRPORT = code) AND CANCELLED IN (0, 1)
  AND {" AND ".join(f"{c} IS NOT NULL" for c in sorted({c for t in TARGETS for c in t.formula.terms}))}
"""
