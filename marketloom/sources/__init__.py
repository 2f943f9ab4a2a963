"""Data sources and sinks: CSV files, databases, the Parquet lake, the catalog and topics."""
