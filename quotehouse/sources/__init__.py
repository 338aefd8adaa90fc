"""Data sources and sinks: the API feed, Parquet directories, text files and databases."""
