"""Rendering of rows as SQL text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, skipping nulls."""
    return concat_ws("", *(lit(part) for part in parts))


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format ``value`` as a standard SQL literal."""
    text = value.cast("string")
    match data_type:
        case NumericType() | BooleanType():
            literal = text
        case StringType():
            literal = _quote_string(text)
        case DateType():
            literal = concat(lit("DATE "), _quote_string(text))
        case TimestampNTZType():
            literal = concat(lit("TIMESTAMP "), _quote_string(text))
        case _:
            raise TypeError(f"{data_type.simpleString()} has no SQL literal")
    return coalesce(literal, lit("NULL"))


def insert_statement(table_name: str, schema: StructType) -> Column:
    """Build the INSERT statement that recreates the current row, given its schema."""
    values = concat_ws(
        ", ", *(sql_literal(col(field.name), field.dataType) for field in schema)
    )
    return concat_text(
        f"INSERT INTO {table_name} ({', '.join(schema.names)}) VALUES (", values, ");"
    )


def _quote_string(text: Column) -> Column:
    return concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
