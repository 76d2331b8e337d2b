"""Data sources and sinks: CSV feeds, Parquet directories, the catalog and databases."""
