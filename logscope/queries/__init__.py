"""Queries that run every operator and job on a *snapshot*: a folder of Parquet exports of the input tables.

Each query takes ``(spark, folder)``, returns a DataFrame and serves as a usage example. The snapshot is read-only:
jobs that write use a new store in the shared checkpoint folder. Where a result can be expressed in DuckDB, the
corresponding ``*_sql`` module provides an independent reference query.
"""
