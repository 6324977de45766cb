"""DDL generation for objects in an exported database catalog. Identifiers are quoted but never escaped."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    flatten,
    lit,
    replace,
    transform,
    upper,
    when,
)

from ledgerlens.functions.sql_text import concat_text

# Character types, which are declared with a length.
_SIZED_TYPES = ["VARCHAR2", "CHAR", "NVARCHAR2", "NCHAR"]


def is_system_generated_name(name: Column) -> Column:
    """Check whether the name was generated by the database. Such names differ between schemas."""
    return name.like("SYS_%")


def is_key(constraint: Column) -> Column:
    """Check whether the constraint is a primary or unique key, which a foreign key can reference."""
    return constraint["constraint_type"].isin("P", "U")


def format_name_and_type(column: Column) -> Column:
    data_type = column["data_type"]
    precision = column["data_precision"]
    scale = column["data_scale"]
    size = when(
        data_type.isin(_SIZED_TYPES), concat_text("(", column["data_length"], ")")
    ).when(
        (data_type == "NUMBER") & precision.isNotNull(),
        concat_text("(", precision, when(scale > 0, concat_text(",", scale)), ")"),
    )
    return concat_text(quoted(column["column_name"]), " ", data_type, size)


def column_definition(column: Column) -> Column:
    return concat_text(
        format_name_and_type(column), when(column["nullable"] == "N", " NOT NULL")
    )


def primary_key_clause(constraint: Column) -> Column:
    name = constraint["constraint_name"]
    prefix = when(is_system_generated_name(name), "").otherwise(
        concat_text("CONSTRAINT ", quoted(name), " ")
    )
    return concat_text(
        prefix, "PRIMARY KEY ", format_identifier_list(constraint["column_names"])
    )


def reference(key: Column) -> Column:
    """Build an unnamed FOREIGN KEY clause from a struct of ``constraint``, ``parent_table`` and ``parent_key``."""
    parent = concat_text(
        quoted(key["parent_table"]),
        " ",
        format_identifier_list(key["parent_key"]["column_names"]),
    )
    return concat_text(
        "FOREIGN KEY ",
        format_identifier_list(key["constraint"]["column_names"]),
        " REFERENCES ",
        parent,
    )


def foreign_key_clause(key: Column) -> Column:
    return concat_text(
        "CONSTRAINT ", quoted(key["constraint"]["constraint_name"]), " ", reference(key)
    )


def create_table(name: Column, *sections: Column) -> Column:
    """Build a CREATE TABLE statement. Each section is an array of column or constraint definitions, or null."""
    definitions = flatten(array_compact(array(*sections)))
    body = array_join(
        transform(definitions, lambda definition: concat_text("  ", definition)), ",\n"
    )
    return concat_text("CREATE TABLE ", quoted(name), " (\n", body, "\n);")


def alter_column(table: Column, column: Column, exists: Column) -> Column:
    action = when(exists, " MODIFY ").otherwise(" ADD ")
    return concat_text(
        "ALTER TABLE ", quoted(table), action, column_definition(column), ";"
    )


def create_index(
    name: Column, table: Column, columns: Column, uniqueness: Column
) -> Column:
    index_type = when(uniqueness == "UNIQUE", "UNIQUE INDEX ").otherwise("INDEX ")
    return concat_text(
        "CREATE ",
        index_type,
        quoted(name),
        " ON ",
        quoted(table),
        " ",
        format_identifier_list(columns),
        ";",
    )


def drop_object(object_type: Column, name: Column) -> Column:
    cascade = when(object_type == "TABLE", " CASCADE CONSTRAINTS")
    return concat_text("DROP ", object_type, " ", quoted(name), cascade, ";")


def portable_source(
    object_type: Column, name: Column, owner: Column, source: Column
) -> Column:
    """Strip the schema qualifier and EDITIONABLE from a routine's source, or return a comment if its export failed."""
    return coalesce(
        replace(strip_schema_qualifier(source, owner), lit("EDITIONABLE ")),
        missing_ddl_comment(object_type, name),
    )


def strip_schema_qualifier(source: Column, owner: Column) -> Column:
    return replace(source, concat_text(quoted(upper(owner)), "."))


def missing_ddl_comment(object_type: Column, name: Column) -> Column:
    return concat_text("-- Error getting DDL for ", object_type, " ", quoted(name))


def quoted(name: Column) -> Column:
    return concat_text('"', name, '"')


def format_identifier_list(names: Column) -> Column:
    return concat_text("(", array_join(transform(names, quoted), ", "), ")")
