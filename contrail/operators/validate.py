"""Basic rules a flight delivery must meet before the models rely on it.

Each failing delivery gives one row per broken rule, so a quarantine table
can say why a row was held back.  Rules:

* ``null_feature``   - a model feature column is null
* ``bad_label``      - a target label is null or not 0/1
* ``label_mismatch`` - a 0/1 delay label disagrees with its delay minutes
* ``bad_code``       - a carrier code is not 2 of A-Z/0-9, or an airport not 3 of A-Z
* ``bad_clock``      - a clock time is negative or not a valid HHMM
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import hhmm_ok, matches_fully

FEATURE_COLUMNS = (
    "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DISTANCE",
)
LABEL_COLUMNS = ("CANCELLED", "DEPARTURE_DELAY_INDEX", "ARRIVAL_DELAY_INDEX")
CLOCK_COLUMNS = (
    "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "WHEELS_OFF",
    "WHEELS_ON", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME",
)
DELAY_LABELS = (("DEPARTURE_DELAY_INDEX", "DEPARTURE_DELAY"), ("ARRIVAL_DELAY_INDEX", "ARRIVAL_DELAY"))
RULES = ("null_feature", "bad_label", "label_mismatch", "bad_code", "bad_clock")


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _is_01(c: Column) -> Column:
    return c.isin(0, 1)


def rule_checks(delay_threshold: int = 15) -> dict[str, Column]:
    """Each rule as a boolean column that is true when the row breaks it."""
    null_feature = _any([F.col(c).isNull() for c in FEATURE_COLUMNS])
    bad_label = _any([F.col(c).isNull() | ~_is_01(F.col(c)) for c in LABEL_COLUMNS])
    mismatch = _any([
        _is_01(F.col(idx)) & F.col(delay).isNotNull()
        & (F.col(idx) != F.when(F.col(delay) >= delay_threshold, 1).otherwise(0))
        for idx, delay in DELAY_LABELS
    ])

    def bad(c: str, pattern: str) -> Column:
        return F.col(c).isNotNull() & ~matches_fully(F.col(c), pattern)

    bad_code = (bad("AIRLINE", "[A-Z0-9]{2}") | bad("ORIGIN_AIRPORT", "[A-Z]{3}")
                | bad("DESTINATION_AIRPORT", "[A-Z]{3}"))
    bad_clock = _any([~hhmm_ok(F.col(c)) for c in CLOCK_COLUMNS])
    return {
        "null_feature": F.coalesce(null_feature, F.lit(False)),
        "bad_label": F.coalesce(bad_label, F.lit(False)),
        "label_mismatch": F.coalesce(mismatch, F.lit(False)),
        "bad_code": F.coalesce(bad_code, F.lit(False)),
        "bad_clock": F.coalesce(bad_clock, F.lit(False)),
    }


def broken_rules(delay_threshold: int = 15) -> Column:
    """An array with the names of the rules a row breaks (empty when none)."""
    checks = rule_checks(delay_threshold)
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )


def flag_rows(records: DataFrame, delay_threshold: int = 15) -> DataFrame:
    """Every delivery with its broken rules (may be empty); no shuffle."""
    return records.withColumn("_rules", broken_rules(delay_threshold))


def violations(records: DataFrame, delay_threshold: int = 15, distinct: bool = True) -> DataFrame:
    """One row per delivery and broken rule; exact repeats count once."""
    out = (
        flag_rows(records.select("FLIGHT_ID", "INGESTED_AT", *_rule_inputs()), delay_threshold)
        .where(F.size("_rules") > 0)
        .select("FLIGHT_ID", "INGESTED_AT", F.explode("_rules").alias("rule"))
    )
    return out.distinct() if distinct else out


def _rule_inputs() -> list[str]:
    cols = list(FEATURE_COLUMNS) + list(LABEL_COLUMNS) + list(CLOCK_COLUMNS)
    cols += [d for _, d in DELAY_LABELS]
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return seen


VALIDATE_SQL = r"""
WITH r AS (
  SELECT DISTINCT FLIGHT_ID, INGESTED_AT,
    (AIRLINE IS NULL OR FLIGHT_NUMBER IS NULL OR ORIGIN_AIRPORT IS NULL OR DESTINATION_AIRPORT IS NULL
     OR SCHEDULED_DEPARTURE IS NULL OR SCHEDULED_ARRIVAL IS NULL OR DISTANCE IS NULL) AS null_feature,
    (CANCELLED IS NULL OR CANCELLED NOT IN (0, 1) OR DEPARTURE_DELAY_INDEX IS NULL
     OR DEPARTURE_DELAY_INDEX NOT IN (0, 1) OR ARRIVAL_DELAY_INDEX IS NULL
     OR ARRIVAL_DELAY_INDEX NOT IN (0, 1)) AS bad_label,
    coalesce((DEPARTURE_DELAY_INDEX IN (0, 1) AND DEPARTURE_DELAY IS NOT NULL
              AND DEPARTURE_DELAY_INDEX <> CASE WHEN DEPARTURE_DELAY >= 15 THEN 1 ELSE 0 END), false)
    OR coalesce((ARRIVAL_DELAY_INDEX IN (0, 1) AND ARRIVAL_DELAY IS NOT NULL
              AND ARRIVAL_DELAY_INDEX <> CASE WHEN ARRIVAL_DELAY >= 15 THEN 1 ELSE 0 END), false)
      AS label_mismatch,
    (coalesce(NOT regexp_full_match(AIRLINE, '[A-Z0-9]{2}'), false)
     OR coalesce(NOT regexp_full_match(ORIGIN_AIRPORT, '[A-Z]{3}'), false)
     OR coalesce(NOT regexp_full_match(DESTINATION_AIRPORT, '[A-Z]{3}'), false)) AS bad_code,
    (coalesce(SCHEDULED_DEPARTURE < 0 OR SCHEDULED_DEPARTURE // 100 > 23 OR SCHEDULED_DEPARTURE % 100 > 59, false)
     OR coalesce(DEPARTURE_TIME < 0 OR DEPARTURE_TIME // 100 > 23 OR DEPARTURE_TIME % 100 > 59, false)
     OR coalesce(WHEELS_OFF < 0 OR WHEELS_OFF // 100 > 23 OR WHEELS_OFF % 100 > 59, false)
     OR coalesce(WHEELS_ON < 0 OR WHEELS_ON // 100 > 23 OR WHEELS_ON % 100 > 59, false)
     OR coalesce(SCHEDULED_ARRIVAL < 0 OR SCHEDULED_ARRIVAL // 100 > 23 OR SCHEDULED_ARRIVAL % 100 > 59, false)
     OR coalesce(ARRIVAL_TIME < 0 OR ARRIVAL_TIME // 100 > 23 OR ARRIVAL_TIME % 100 > 59, false)) AS bad_clock
  FROM flight_records)
SELECT FLIGHT_ID, INGESTED_AT, 'null_feature' AS rule FROM r WHERE null_feature
UNION ALL SELECT FLIGHT_ID, INGESTED_AT, 'bad_label' FROM r WHERE bad_label
UNION ALL SELECT FLIGHT_ID, INGESTED_AT, 'label_mismatch' FROM r WHERE label_mismatch
UNION ALL SELECT FLIGHT_ID, INGESTED_AT, 'bad_code' FROM r WHERE bad_code
UNION ALL SELECT FLIGHT_ID, INGESTED_AT, 'bad_clock' FROM r WHERE bad_clock
"""
