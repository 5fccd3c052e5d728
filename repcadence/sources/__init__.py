"""Table sources and sinks: Parquet directories, CSV files, order files and the warehouse."""
