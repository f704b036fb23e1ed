"""Structured Streaming jobs over tables that arrive as appended Parquet files."""
