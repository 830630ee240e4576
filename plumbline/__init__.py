"""Spark jobs that load building-permit feeds and validate them against a monthly permit survey."""

__version__ = "0.1.0"
