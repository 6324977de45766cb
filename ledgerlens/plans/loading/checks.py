"""Sanity checks for stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlens.operators import relational
from ledgerlens.operators.roster import select_groups, select_students
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import list_existing_tables, read_table, read_tables


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table present in ``data_dir``."""
    return relational.row_counts(
        {
            name: read_table(spark, data_dir, name)
            for name in list_existing_tables(spark, data_dir)
        }
    )


def stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a job's output table without recomputing it. ``data_dir`` is that job's output directory."""
    return Store(spark, data_dir).read(table)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, order items and students whose foreign key references a missing parent."""
    categories, products, orders, items, roster = read_tables(
        spark,
        data_dir,
        "shop_categories",
        "shop_products",
        "shop_orders",
        "shop_order_items",
        "roster_rows",
    )
    return relational.union_all(
        [
            _find_relation_orphans(
                "product_category", products, "category_id", categories
            ),
            _find_relation_orphans("item_order", items, "order_id", orders),
            _find_relation_orphans("item_product", items, "product_id", products),
            _find_relation_orphans(
                "student_group",
                select_students(roster),
                "group_id",
                select_groups(roster),
            ),
        ]
    )


def parity_majority(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_order_items",
    column: str = "quantity",
) -> DataFrame:
    """Check whether a numeric column contains more even values than odd values."""
    return relational.parity_majority(read_table(spark, data_dir, table), column)


def _find_relation_orphans(
    relation: str, children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Find the orphan rows for one relation. Assumes that each table's primary key is its first column."""
    return relational.find_orphans(
        children, foreign_key, parents, parents.columns[0]
    ).select(
        lit(relation).alias("relation"),
        col(children.columns[0]).alias("child_id"),
        col(foreign_key).alias("parent_id"),
    )
