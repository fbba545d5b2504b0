"""Equipment-failure analytics on Spark: ingest, clean and analyze sensor logs."""

__version__ = "0.1.0"
