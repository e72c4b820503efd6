"""Pure-Python reference implementation of row-by-row INSERTs, used to verify bulk loads."""

import re
from datetime import date

from tallyhouse.model.operational import OPERATIONAL_TABLES
from tallyhouse.model.table import BIGINT, DATE, INT, PRICE, SMALLINT, Field, Table
from tallyhouse.sources.tables import Tables
from tests.support import collect_sorted_tuples

INTEGER_LIMITS = {SMALLINT: 2**15, INT: 2**31, BIGINT: 2**63}


class RowByRowDatabase:
    def __init__(self, source: Tables):
        self.keys = {
            t: set(collect_sorted_tuples(source.read(t), *t.key))
            for t in OPERATIONAL_TABLES
        }

    def insert(self, table: Table, columns: list | None, values: list | None) -> str:
        """Attempt to insert one row and return "loaded" or the rejection reason."""
        columns = table.columns if columns is None else columns
        if values is None or not len(values) == len(columns) == len(
            set(columns) & set(table.columns)
        ):
            return "shape"
        raw_row = {
            name: text
            for name, text in zip(columns, values, strict=True)
            if text is not None
        }
        try:
            row = {
                f.name: parse_field_value(raw_row[f.name], f)
                for f in table.fields
                if f.name in raw_row
            }
        except ValueError:
            return "value"
        key = tuple(row.get(name) for name in table.key)
        if None in key:
            return "null_key"
        for column, parent in table.foreign_keys.items():
            if column in row and (row[column],) not in self.keys[parent]:
                return "orphan"
        if key in self.keys[table]:
            return "duplicate"
        self.keys[table].add(key)
        return "loaded"


def parse_field_value(text: str, field: Field):
    if field.type in INTEGER_LIMITS:
        if (
            re.fullmatch("-?[0-9]+", text)
            and -INTEGER_LIMITS[field.type] <= int(text) < INTEGER_LIMITS[field.type]
        ):
            return int(text)
    elif field.type == PRICE:
        if re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", text):
            return text
    elif field.type == DATE:
        if re.fullmatch("[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}", text):
            return date.fromisoformat(text)
    elif field.max_length is None or len(text) <= field.max_length:
        return text
    raise ValueError(text)
