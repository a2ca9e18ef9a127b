"""Log ingest, anomaly detection and incident analysis on Apache Spark."""

__version__ = "0.1.0"
