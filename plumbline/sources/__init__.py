"""Readers that load Parquet tables and folders of raw files into DataFrames with the same schema."""
