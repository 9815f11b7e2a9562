"""Distinct counts from one fixed-size sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size; 14 keeps the standard error below 1%.
SKETCH_SIZE = 14


def bounded_distinct_count(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """One row per distinct ``keys`` (NULLs group together) with ``out``: the estimated
    number of distinct non-null ``value``s. Sketches are merged map-side, so a hot group
    costs one sketch per task; a group without values counts 0."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_SIZE))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).alias(out))
