"""Mergeable sketches for approximate counting."""

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
LOG2_REGISTERS = 14
# Merge sketches per group first, so that no single task receives a sketch from every input split.
MERGE_GROUP = "spark_partition_id() % 256"


def build_distinct_sketch(column: str) -> str:
    """Aggregate non-null values into an HLL sketch, hashing them first to support all types and empty strings."""
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {LOG2_REGISTERS})"


def estimate_distinct_count(sketch: str) -> str:
    """Union HLL sketches and estimate their combined distinct count."""
    return f"hll_sketch_estimate(hll_union_agg({sketch}, true))"
