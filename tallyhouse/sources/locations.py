"""Resolve a location to a source of operational tables."""

from pyspark.sql import SparkSession

from tallyhouse.sources.csv import CsvExtract
from tallyhouse.sources.jdbc import JdbcDatabase
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ParquetExtract, Tables


def open_source(spark: SparkSession, location: str, **jdbc_kwargs) -> Tables:
    """Open a ``jdbc:`` URL, a ``csv:<directory>`` path, a store, or a directory of Parquet tables.

    ``jdbc_kwargs`` are passed to ``JdbcDatabase`` and ignored for other sources.
    """
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, location, **jdbc_kwargs)
    if location.startswith("csv:"):
        return CsvExtract(spark, location.removeprefix("csv:"))
    snapshot = Store(spark, location).current()
    return snapshot if snapshot.version else ParquetExtract(spark, location)
