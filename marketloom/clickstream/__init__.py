"""Click messages and batch analysis of stored clicks.

Stored clicks that share an ``event_id`` are exact duplicates. A single scraper can heavily skew the data,
so session-level and account-level computations first pre-aggregate over short time windows.
"""
