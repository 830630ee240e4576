"""Writers for Parquet tables in a data lake and for single named files."""
