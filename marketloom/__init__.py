"""Marketloom: Spark pipelines that load a marketplace's raw order files and clickstream into a warehouse."""

__version__ = "0.1.0"
