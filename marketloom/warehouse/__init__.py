"""Warehouse tables and sales reports.

Every function expects order tables with one row per primary key, such as the staging views. Where possible,
child rows are pre-aggregated by parent key before joining. This prevents join fan-out from inflating totals
and reduces skewed order, product, seller or account keys before any join.
"""
