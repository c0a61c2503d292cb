"""Fixed schemas and model formulas of the flight data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 33 columns of the flight export file, in file order, with their types.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("YEAR", "int"),
    ("MONTH", "int"),
    ("DAY", "int"),
    ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"),
    ("FLIGHT_NUMBER", "int"),
    ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "int"),
    ("DEPARTURE_TIME", "int"),
    ("DEPARTURE_DELAY", "int"),
    ("DEPARTURE_DELAY_INDEX", "int"),
    ("TAXI_OUT", "int"),
    ("WHEELS_OFF", "int"),
    ("SCHEDULED_TIME", "int"),
    ("ELAPSED_TIME", "int"),
    ("AIR_TIME", "int"),
    ("DISTANCE", "int"),
    ("WHEELS_ON", "int"),
    ("TAXI_IN", "int"),
    ("SCHEDULED_ARRIVAL", "int"),
    ("ARRIVAL_TIME", "int"),
    ("ARRIVAL_DELAY", "int"),
    ("ARRIVAL_DELAY_INDEX", "int"),
    ("DIVERTED", "int"),
    ("CANCELLED", "int"),
    ("CANCELLATION_REASON", "int"),
    ("AIR_SYSTEM_DELAY", "int"),
    ("SECURITY_DELAY", "int"),
    ("AIRLINE_DELAY", "int"),
    ("LATE_AIRCRAFT_DELAY", "int"),
    ("WEATHER_DELAY", "int"),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
STRING_COLUMNS: frozenset[str] = frozenset(n for n, t in FLIGHT_FIELDS if t == "string")

_TYPES = {"int": T.IntegerType(), "string": T.StringType()}

FLIGHT_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in FLIGHT_FIELDS])

# A landed delivery: the flight key, the 33 file columns and the load time.
RECORD_SCHEMA = T.StructType(
    [T.StructField("FLIGHT_ID", T.LongType(), True)]
    + list(FLIGHT_SCHEMA.fields)
    + [T.StructField("INGESTED_AT", T.TimestampType(), True)]
)
RECORD_COLUMNS: list[str] = RECORD_SCHEMA.fieldNames()

SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("FLIGHT_ID", T.LongType(), True),
        T.StructField("YEAR", T.IntegerType(), True),
        T.StructField("MONTH", T.IntegerType(), True),
        T.StructField("DAY", T.IntegerType(), True),
        T.StructField("DAY_OF_WEEK", T.IntegerType(), True),
        T.StructField("AIRLINE", T.StringType(), True),
        T.StructField("FLIGHT_NUMBER", T.IntegerType(), True),
        T.StructField("TAIL_NUMBER", T.StringType(), True),
        T.StructField("ORIGIN_AIRPORT", T.StringType(), True),
        T.StructField("DESTINATION_AIRPORT", T.StringType(), True),
        T.StructField("SCHEDULED_DEPARTURE", T.IntegerType(), True),
        T.StructField("SCHEDULED_TIME", T.IntegerType(), True),
        T.StructField("DISTANCE", T.IntegerType(), True),
        T.StructField("SCHEDULED_ARRIVAL", T.IntegerType(), True),
        T.StructField("PUBLISHED_AT", T.TimestampType(), True),
    ]
)

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("FLIGHT_ID", T.LongType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("algorithm", T.StringType(), True),
        T.StructField("label", T.DoubleType(), True),
        T.StructField("raw_prediction", T.ArrayType(T.DoubleType()), True),
        T.StructField("probability", T.ArrayType(T.DoubleType()), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class Formula:
    """A model formula ``label ~ term + term + ...`` over flight columns.

    String terms are one-hot encoded, numeric terms pass through unscaled.
    """

    label: str
    terms: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.label, *self.terms]

    @property
    def string_terms(self) -> list[str]:
        return [t for t in self.terms if t in STRING_COLUMNS]

    def __str__(self) -> str:
        return f"{self.label} ~ {' + '.join(self.terms)}"


@dataclass(frozen=True)
class Target:
    """A prediction target: its formula, positive class and short name."""

    name: str
    formula: Formula
    positive_label: float

    @property
    def column(self) -> str:
        return self.formula.label


CANCELLATION = Target(
    "cancellation",
    Formula(
        "CANCELLED",
        ("AIRLINE", "FLIGHT_NUMBER", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DISTANCE"),
    ),
    positive_label=1.0,
)
DEPARTURE_DELAY = Target(
    "departure_delay",
    Formula(
        "DEPARTURE_DELAY_INDEX",
        ("AIRLINE", "FLIGHT_NUMBER", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE"),
    ),
    positive_label=0.0,
)
ARRIVAL_DELAY = Target(
    "arrival_delay",
    Formula(
        "ARRIVAL_DELAY_INDEX",
        ("AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_ARRIVAL"),
    ),
    positive_label=0.0,
)

TARGETS: tuple[Target, ...] = (CANCELLATION, DEPARTURE_DELAY, ARRIVAL_DELAY)
TARGETS_BY_COLUMN: dict[str, Target] = {t.column: t for t in TARGETS}
ALGORITHMS: tuple[str, ...] = ("forest", "logreg")


def target_for(name_or_column: str) -> Target:
    """Look a target up by its label column or short name."""
    for t in TARGETS:
        if name_or_column in (t.name, t.column):
            return t
    raise KeyError(name_or_column)


def model_id(target: Target, algorithm: str) -> str:
    return f"{target.name}_{algorithm}"
