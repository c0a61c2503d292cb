"""Reusable column expressions; all built from Spark SQL functions so they
stay inside whole-stage code generation."""

from contrail.functions.columns import (
    binarize,
    hhmm_ok,
    keyed_bucket,
    matches_fully,
    strict_int,
    strict_int_ok,
    strip_quotes,
)
