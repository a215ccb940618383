"""Structured Streaming jobs that update tables as Parquet files arrive in an input directory."""
