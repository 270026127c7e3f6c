"""Approximate distinct counts in fixed memory, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, when, xxhash64

# 2^13 registers: 8 KB per sketch and a standard error of about 1%.
_HLL_LG_CONFIG_K = 13


def distinct_sketch(text: Column) -> Column:
    """Aggregate non-null strings into a HyperLogLog sketch. Merge sketches with `hll_union_agg`."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(text.isNotNull(), xxhash64(text)), _HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return hll_sketch_estimate(sketch)
