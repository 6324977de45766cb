"""Convert shop entities to JSON documents and run integrity checks on stored collections."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    lpad,
    parse_json,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    sort_array,
    struct,
    translate,
    when,
)

from ledgerlens.operators.relational import row_counts, union_all
from ledgerlens.schemas import ORDER_ITEMS, ORDERS, PRICE, USERS, Entity

# Maximum decimal precision, and the number of digits per chunk when summing prices.
_MAX_DIGITS = 38
_GROUP_DIGITS = 9


def as_documents(df: DataFrame, entity: Entity) -> DataFrame:
    """Rename the key to ``_id`` and the other fields to camel case."""
    value_columns = [
        (
            _to_lossless_number(field.name) if field.type == PRICE else col(field.name)
        ).alias(_to_camel_case(field.name))
        for field in entity.fields[1:]
    ]
    return df.select(col(entity.key).alias("_id"), *value_columns)


def union_collections(collections: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union all documents into one DataFrame, tagging each with its ``collection_name``."""
    documents = union_all(
        df.withColumn("collection_name", lit(entity.collection))
        for entity, df in collections.items()
    )
    text_columns = ["name", "email", "createdAt", "status"]
    id_columns = ["userId", "categoryId", "orderId", "productId"]
    return documents.select(
        "collection_name",
        "_id",
        *text_columns,
        *id_columns,
        "quantity",
        col("price").cast("double"),
    )


def build_integrity_report(
    collections: Mapping[Entity, DataFrame], expensive_threshold: int
) -> DataFrame:
    """Count the documents in each collection, orders with no matching user and orders above the threshold."""
    orders = collections[ORDERS]
    users = collections[USERS].select(col("_id").alias("userId"))
    expensive_orders = _find_orders_above(collections[ORDER_ITEMS], expensive_threshold)
    checks = {
        **{entity.name: documents for entity, documents in collections.items()},
        "invalid_orders": orders.join(users, "userId", "left_anti"),
        "expensive_orders": orders.join(expensive_orders, "_id", "left_semi"),
    }
    return row_counts(checks).withColumnRenamed("table_name", "check_name")


def _to_camel_case(name: str) -> str:
    return re.sub(r"_(.)", lambda match: match[1].upper(), name)


def _to_lossless_number(column: str) -> Column:
    """Return a variant that keeps full precision: a JSON number, or a string if readers would round the number."""
    digits = regexp_replace(column, r"^\+?(-?)0*(?=[0-9])", "$1")
    fits_decimal = length(translate(digits, "-.", "")) <= _MAX_DIGITS
    return when(fits_decimal, parse_json(digits)).otherwise(digits.cast("variant"))


def _find_orders_above(items: DataFrame, threshold: int) -> DataFrame:
    """Return the ``_id`` of each order whose item total exceeds ``threshold``, using arbitrary-precision arithmetic.

    Prices are split into fixed-width digit chunks aligned at the decimal point, and each position is
    summed separately. After subtracting the threshold, carries propagate from the least significant
    chunk using ceiling division, so the final carry is positive if and only if the difference is.
    """
    base = 10**_GROUP_DIGITS
    decimal_type = f"decimal({_MAX_DIGITS},0)"
    price = col("price").cast("string")
    integer_part = regexp_extract(price, "[0-9]+", 0)
    fraction_part = regexp_extract(price, r"\.([0-9]+)", 1)
    integer_chunk_count, fraction_chunk_count = (
        ceil(length(part) / _GROUP_DIGITS).cast("int")
        for part in (integer_part, fraction_part)
    )
    digits = concat(
        lpad(integer_part, integer_chunk_count * _GROUP_DIGITS, "0"),
        rpad(fraction_part, fraction_chunk_count * _GROUP_DIGITS, "0"),
    )
    chunks = items.select(
        col("orderId").alias("_id"),
        (
            col("quantity").cast("decimal(19,0)")
            * when(price.startswith("-"), -1).otherwise(1)
        ).alias("factor"),
        integer_chunk_count.alias("whole_groups"),
        posexplode(regexp_extract_all(digits, lit("." * _GROUP_DIGITS), 0)).alias(
            "position", "digits"
        ),
    )
    chunk_sums = chunks.groupBy(
        "_id", (col("whole_groups") - 1 - col("position")).alias("place")
    ).agg(
        coalesce(F.sum(col("factor") * col("digits").cast("int")), lit(0)).alias(
            "amount"
        )
    )
    excess = (col("amount") - when(col("place") == 0, threshold).otherwise(0)).alias(
        "excess"
    )

    def propagate_carry(carry: Column, chunk: Column) -> Column:
        value = carry + chunk["excess"]
        return ((value + pmod(-value, lit(base))) / base).cast(decimal_type)

    final_carry = aggregate(
        sort_array(collect_list(struct("place", excess))),
        lit(0).cast(decimal_type),
        propagate_carry,
    )
    return (
        chunk_sums.groupBy("_id")
        .agg(final_carry.alias("total"))
        .filter(col("total") > 0)
        .select("_id")
    )
