"""Data tests, quality gates, audits and profiling for the order tables."""
