"""Data sources and sinks: Parquet tables, the landing folder and the ride topic."""
