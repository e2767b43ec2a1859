"""Road-crash risk analytics on Spark: ingest, curate, profile, train and score."""

__version__ = "0.1.0"
