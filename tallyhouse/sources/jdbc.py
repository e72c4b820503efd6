"""Parallel reads and writes of SQL database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType

from tallyhouse.model.table import DATE, TEXT, TOTAL, Field, Table

DEFAULT_NUM_PARTITIONS = 8


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source and sink for the database at ``url``.

    ``options`` are passed to Spark's JDBC source (user, password, etc.), and ``table_names`` maps
    declared table names to database table names. Column matching ignores case and underscores,
    so ``orderDate`` matches ``order_date``. Spark prunes the columns that a job doesn't use.
    """

    spark: SparkSession
    url: str = field(repr=False)
    slices: int = DEFAULT_NUM_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` over ``slices`` connections, range-partitioned by its primary key.

        Keys don't change during the read, and the outer ranges are unbounded and cover nulls, so
        every row is read exactly once. If the leading key column is neither numeric nor a string,
        partition by the first integer column, which identifies the change, order or fact.
        """
        table_name = self._name_of(table)
        reader = self._reader().option("dbtable", table_name)
        df = reader.load()
        source_columns = {
            _normalize_column_name(column): column for column in df.columns
        }
        column_map = {
            column: source_columns.get(_normalize_column_name(column), column)
            for column in table.columns
        }
        if self.slices > 1 and (partition_field := _find_partition_field(table)):
            if partition_field.type == TEXT:
                predicates = self._text_ranges(table, column_map[partition_field.name])
                df = self._reader().jdbc(
                    self.url, table_name, predicates=predicates, properties={}
                )
            else:
                df = reader.options(
                    **self._number_ranges(table_name, column_map[partition_field.name])
                ).load()
        return table.conform(df.select(*column_map.values()).toDF(*column_map))

    def write(self, table: Table, rows: DataFrame, mode: str = "overwrite") -> None:
        """Truncate and reload ``table``, preserving its indexes, or append in ``append`` mode.

        The table is created if it doesn't exist. JDBC's hybrid calendar skips 5 to 14 October 1582,
        so those dates are written as the 15th.
        """
        column_types = [
            f"{f.name} VARCHAR({f.max_length})" for f in table.fields if f.max_length
        ]
        # 31 is the highest decimal precision that all common databases support.
        column_types += [
            f"{f.name} DECIMAL(31, 2)" for f in table.fields if f.type == TOTAL
        ]
        writer = table.conform(rows).write.options(
            truncate=True, numPartitions=self.slices
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, self._name_of(table), mode, dict(self.options))

    def count(self, table: Table) -> int:
        """Return the row count of ``table``, pushing the count down to the database."""
        query = f"SELECT COUNT(*) AS row_count FROM {self._name_of(table)}"
        return self._reader().option("query", query).load().first()[0]

    def _name_of(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _text_ranges(self, table: Table, column: str) -> list[str]:
        """Build one SQL predicate per partition from evenly spaced keys selected by the database.

        Each predicate excludes all earlier ones, so the partitions are disjoint and cover every
        row regardless of the database's collation.
        """
        quoted_column = self._dialect().quoteIdentifier(column)
        keys_query = f"SELECT {quoted_column} AS cut FROM {self._name_of(table)} ORDER BY {quoted_column}"
        numbered_query = (
            f"SELECT ROW_NUMBER() OVER () AS place, cut FROM ({keys_query}) sorted"
        )
        bounds_filter = f"MOD(place, {self.count(table) // self.slices + 1}) = 0 AND cut IS NOT NULL"
        bounds_query = (
            f"SELECT place, cut FROM ({numbered_query}) numbered WHERE {bounds_filter}"
        )
        bounds = sorted(self._reader().option("query", bounds_query).load().collect())
        within_bound = [
            f"{quoted_column} <= {self._dialect().compileValue(bound)}"
            for _, bound in bounds
        ]
        above_bound = [f"NOT ({predicate})" for predicate in within_bound]
        predicates = [
            " AND ".join([*above_bound[:i], predicate])
            for i, predicate in enumerate(within_bound)
        ]
        return [
            *predicates,
            f"{quoted_column} IS NULL OR ({' AND '.join(above_bound) or '1 = 1'})",
        ]

    def _number_ranges(self, table_name: str, column: str) -> dict[str, object]:
        """Build JDBC partitioning options. The database finds the bounds, usually from an index."""
        quoted_column = self._dialect().quoteIdentifier(column)
        bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table_name}"
        lower_bound, upper_bound = (
            self._reader().option("query", bounds_query).load().first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.slices,
        }

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(**options)


def _find_partition_field(table: Table) -> Field | None:
    leading_key_fields = [
        f for f in table.fields if f.name in table.key[:1] and f.type != DATE
    ]
    integer_fields = [f for f in table.fields if isinstance(f.type, IntegralType)]
    return next(iter(leading_key_fields + integer_fields), None)


def _normalize_column_name(column: str) -> str:
    return column.replace("_", "").lower()
