"""Batch pipeline from order files to source tables, bronze lake, catalog and tested staging views."""
