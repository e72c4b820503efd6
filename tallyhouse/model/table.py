"""Declarative table definitions.

Parquet does not enforce keys, lengths or defaults, so they are declared once here and shared by
loads and validation checks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TINYINT = ByteType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
TEXT = StringType()
BINARY = BinaryType()
PRICE = DecimalType(10, 2)
# Sums of prices use the maximum decimal precision to avoid overflow as history grows.
TOTAL = DecimalType(38, 2)

# Optional column on incoming rows. A non-null value is the reason the row should be quarantined
# instead of loaded.
REJECTION_COLUMN = "rejection"


@dataclass(frozen=True)
class Field:
    """Column definition. ``max_length`` is in code points; ``default`` fills a missing column."""

    name: str
    type: DataType
    max_length: int | None = None
    default: int | str | None = None


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: ``expression`` maps ``column`` to a non-negative partition directory number.

    Each file is sorted by the expressions in ``clustering``, and then by ``column``.
    """

    column: str
    expression: str
    clustering: tuple[str, ...] = ()

    @classmethod
    def by_year(cls, column: str, together: tuple[str, ...] = ()) -> Partitioning:
        """Partition by year, clustering by the ``together`` columns within each 13-week period.

        Values that repeat from day to day then compress well, while date range scans can still
        skip the other periods.
        """
        clustering = (f"unix_date({column}) DIV 91", *together) if together else ()
        return cls(column, f"greatest(year({column}), 0)", clustering)

    @classmethod
    def by_number_block(cls, column: str) -> Partitioning:
        """Partition by ranges of 2^24 consecutive values, using at most 1,024 partitions.

        New and updated orders have nearby numbers, so a batch touches few partitions. The modulo
        prevents sparse values from creating one partition each.
        """
        return cls(column, f"pmod(shiftright({column}, 24), 1024)")

    def value(self) -> Column:
        return expr(self.expression)

    def order(self) -> list[Column]:
        return [*map(expr, self.clustering), col(self.column)]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and constraints. ``foreign_keys`` maps a column to its parent table.

    ``plain`` columns are written without dictionary encoding. This suits keys that repeat rarely
    or only in adjacent rows, which compress better than a dictionary plus its indices.
    """

    name: str
    fields: tuple[Field, ...] = field(repr=False)
    key: tuple[str, ...] = field(default=(), repr=False)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict, repr=False)
    partitioning: Partitioning | None = field(default=None, repr=False)
    plain: tuple[str, ...] = field(default=(), repr=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.type) for f in self.fields])

    def only(self, *columns: str) -> Table:
        """Project this table definition to ``columns``, for column pruning or access control."""
        key = self.key if set(self.key) <= set(columns) else ()
        return Table(self.name, tuple(f for f in self.fields if f.name in columns), key)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast ``df`` to this table's schema, followed by ``extra_columns``.

        Missing columns are filled with their defaults. Explicit nulls are preserved.
        """
        input_types = {column.name: column.dataType for column in df.schema}

        def conform_column(f: Field) -> Column | str:
            if input_types.get(f.name) == f.type:
                return f.name
            column = col(f.name) if f.name in input_types else lit(f.default)
            return column.cast(f.type).alias(f.name)

        return df.select(*map(conform_column, self.fields), *extra_columns)
