"""The interface through which every job reads its input."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.table import Table


class Tables(Protocol):
    """A source that reads a table as a DataFrame conforming to its declared schema."""

    @property
    def spark(self) -> SparkSession: ...

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetExtract:
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )


@dataclass(frozen=True)
class OverlaySource:
    """A source that overrides selected tables of ``base``, for example with a micro-batch."""

    base: Tables
    replaced: Mapping[Table, DataFrame]

    @property
    def spark(self) -> SparkSession:
        return self.base.spark

    def read(self, table: Table) -> DataFrame:
        return self.replaced[table] if table in self.replaced else self.base.read(table)
