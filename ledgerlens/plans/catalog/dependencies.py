"""Foreign key dependency analysis for each DEV schema."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import catalog
from ledgerlens.operators.dependencies import TableDependencies
from ledgerlens.sources.tables import read_table


def foreign_key_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key edges from each table to other tables in the same schema."""
    return catalog.get_foreign_key_edges(read_table(spark, data_dir, "schema_objects"))


def dependency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the tables of each acyclic schema in topological order, referenced tables first."""
    return TableDependencies(
        read_table(spark, data_dir, "schema_objects")
    ).creation_order()


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schema that has a foreign key cycle, with an example cycle path."""
    return TableDependencies(read_table(spark, data_dir, "schema_objects")).cycles()


def deferred_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys to defer until all tables exist, so that a cyclic schema can be created.

    Each strongly connected component forms a ``cycle_group``, named after its first table. Within a group,
    references to a table whose name sorts later are deferred. References outside a cycle are never deferred.
    """
    return TableDependencies(
        read_table(spark, data_dir, "schema_objects")
    ).deferred_references()


def deferred_creation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table creation order for every schema, cyclic or not, ignoring deferred foreign keys.

    See ``deferred_foreign_keys`` for those keys. For acyclic schemas, the result matches ``dependency_order``.
    """
    return TableDependencies(
        read_table(spark, data_dir, "schema_objects")
    ).order_after_deferring()


def dependency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct and transitive dependents of each table."""
    return TableDependencies(read_table(spark, data_dir, "schema_objects")).impact()
