"""Incremental jobs over arriving Parquet files, restartable from their checkpoints."""
