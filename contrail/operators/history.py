"""What was known about past flights at an earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.deliveries import flight_date

ROUTE = ["AIRLINE", "DESTINATION_AIRPORT"]
COUNTS = ["n_past", "n_cancel_known", "n_cancelled", "n_delay_known", "n_delayed"]


def _changes(records: DataFrame) -> DataFrame:
    """How each moment's deliveries change the ``COUNTS`` of a carrier and destination.

    A delivery adds its flight and takes away what the flight's previous delivery
    had added, perhaps to another destination.
    """
    values = [*ROUTE, "CANCELLED", "DEPARTURE_DELAY_INDEX"]
    versions = (records.where("INGESTED_AT is not null").groupBy("FLIGHT_ID", "INGESTED_AT")
                .agg(F.max(F.struct(*values)).alias("new")))
    before = F.lag("new").over(Window.partitionBy("FLIGHT_ID").orderBy("INGESTED_AT"))
    signed = lambda row, sign: F.struct(row.alias("row"), F.lit(sign).cast("long").alias("sign"))
    changes = (versions.withColumn("old", before)
               .select("INGESTED_AT", F.inline(F.array(signed(F.col("new"), 1), signed(F.col("old"), -1))))
               .select(F.col("INGESTED_AT").alias("at"), "sign", "row.*").dropna(subset=ROUTE))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("sign"))), F.lit(0))
    conditions = [F.lit(True), F.col("CANCELLED").isin(0, 1), F.col("CANCELLED") == 1,
                  F.col("DEPARTURE_DELAY_INDEX").isin(0, 1), F.col("DEPARTURE_DELAY_INDEX") == 1]
    return changes.groupBy(*ROUTE, "at").agg(*(total(c).alias(n) for c, n in zip(conditions, COUNTS)))


def recent_delays(records: DataFrame, days: int = 7) -> DataFrame:
    """``(ORIGIN_AIRPORT, day, recent_flights, recent_share)`` as known when each day began (UTC).

    Counts the flights that left an airport in the ``days`` days before, by their latest delivery
    until then, and gives the share of delayed ones.  A delivery counts on the days between its
    arrival and the next one's, so no flight is looked up again for each day.
    """
    starts = F.unix_date("day").cast("long") * 86_400_000_000
    versions = records.select("FLIGHT_ID", "INGESTED_AT", "ORIGIN_AIRPORT", "DEPARTURE_DELAY_INDEX", flight_date().alias("_date")) \
        .dropDuplicates(["FLIGHT_ID", "INGESTED_AT"])
    following = F.lead("INGESTED_AT").over(Window.partitionBy("FLIGHT_ID").orderBy("INGESTED_AT"))
    known = (versions.withColumn("_next", following)
             .where(F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DEPARTURE_DELAY_INDEX").isin(0, 1) & F.col("_date").isNotNull())
             .withColumn("day", F.explode(F.expr(f"sequence(date_add(_date, 1), date_add(_date, {days}))")))
             .where((F.unix_micros("INGESTED_AT") < starts) & (F.col("_next").isNull() | (F.unix_micros("_next") >= starts))))
    return known.groupBy("ORIGIN_AIRPORT", "day").agg(F.count("*").alias("recent_flights"),
                                                      F.avg("DEPARTURE_DELAY_INDEX").alias("recent_share"))


def with_recent_delays(flights: DataFrame, records: DataFrame) -> DataFrame:
    """``flights`` with ``recent_flights`` and ``recent_share`` of their airport; 0 without any."""
    recent = recent_delays(records).withColumnsRenamed({"ORIGIN_AIRPORT": "_airport", "day": "_known"})
    joined = flights.withColumn("_day", flight_date()).join(
        recent, (F.col("_airport") == F.col("ORIGIN_AIRPORT")) & (F.col("_known") == F.col("_day")), "left")
    return joined.select(*flights.columns, F.coalesce("recent_flights", F.lit(0)).alias("recent_flights"),
                         F.coalesce("recent_share", F.lit(0.0)).alias("recent_share"))


def carrier_destination_history(schedule: DataFrame, records: DataFrame) -> DataFrame:
    """Each upcoming flight with its carrier's record to its destination when it was published.

    ``schedule`` has one row per flight.  Past flights count as their newest delivery
    up to ``PUBLISHED_AT`` described them.  ``cancelled_share`` and ``delayed_share``
    are null when no past flight has that label; a flight without carrier,
    destination or time of publication has no history.

    Counts are running sums of changes, first over days and then within the day, so
    one busy carrier and destination is spread over as many tasks as it has days.
    """
    upcoming = schedule.select("FLIGHT_ID", *ROUTE, "PUBLISHED_AT")
    complete = F.col("AIRLINE").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull() & F.col("PUBLISHED_AT").isNotNull()
    asked = upcoming.where(complete).withColumns({"at": F.col("PUBLISHED_AT"), "asks": F.lit(True)})
    line = (_changes(records).unionByName(asked, allowMissingColumns=True)
            .withColumns({"day": F.to_date("at"), **{n: F.coalesce(n, F.lit(0)) for n in COUNTS}}))

    earlier_days = Window.partitionBy(*ROUTE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (line.groupBy(*ROUTE, "day").agg(*(F.sum(n).alias(n) for n in COUNTS))
            .select(*ROUTE, "day", *(F.coalesce(F.sum(n).over(earlier_days), F.lit(0)).alias(f"{n}_before") for n in COUNTS)))
    # The default frame takes in everything of the same moment.
    so_far = Window.partitionBy(*ROUTE, "day").orderBy("at")
    counted = (line.select("*", *(F.sum(n).over(so_far).alias(f"{n}_today") for n in COUNTS)).where("asks")
               .join(days, [*ROUTE, "day"])
               .select("FLIGHT_ID", "PUBLISHED_AT", *((F.col(f"{n}_before") + F.col(f"{n}_today")).alias(n) for n in COUNTS)))
    without = upcoming.where(~complete).select("FLIGHT_ID", "PUBLISHED_AT", *(F.lit(0).cast("long").alias(n) for n in COUNTS))
    return counted.unionByName(without).select(
        "FLIGHT_ID", "PUBLISHED_AT", "n_past", F.try_divide("n_cancelled", "n_cancel_known").alias("cancelled_share"),
        F.try_divide("n_delayed", "n_delay_known").alias("delayed_share"))


# ---------------------------------------------------------------------------
# DuckDB statement over the raw tables stating the same result.

CARRIER_HISTORY_SQL = """
WITH s AS (
  SELECT * FROM scheduled_flights
  QUALIFY row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY PUBLISHED_AT DESC) = 1),
v AS (
  SELECT *, lead(INGESTED_AT) OVER (PARTITION BY FLIGHT_ID ORDER BY INGESTED_AT) AS until
  FROM (SELECT DISTINCT FLIGHT_ID, INGESTED_AT, AIRLINE, DESTINATION_AIRPORT, CANCELLED, DEPARTURE_DELAY_INDEX
        FROM flight_records))
SELECT s.FLIGHT_ID, any_value(s.PUBLISHED_AT) AS PUBLISHED_AT, count(v.FLIGHT_ID) AS n_past,
       avg(v.CANCELLED) FILTER (v.CANCELLED IN (0, 1)) AS cancelled_share,
       avg(v.DEPARTURE_DELAY_INDEX) FILTER (v.DEPARTURE_DELAY_INDEX IN (0, 1)) AS delayed_share
FROM s LEFT JOIN v ON v.AIRLINE = s.AIRLINE AND v.DESTINATION_AIRPORT = s.DESTINATION_AIRPORT
  AND v.INGESTED_AT <= s.PUBLISHED_AT AND (v.until IS NULL OR v.until > s.PUBLISHED_AT)
GROUP BY s.FLIGHT_ID
"""
