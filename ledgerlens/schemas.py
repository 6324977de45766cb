"""Input table schemas and definitions of the five shop entities."""

from dataclasses import dataclass

ID = "bigint"
QUANTITY = "int"
PRICE = "decimal(10,2)"
TIME = "timestamp_ntz"
TEXT = "string"


@dataclass(frozen=True)
class Field:
    """A field of a shop entity. For a foreign key, ``parent`` names the referenced entity."""

    name: str
    type: str
    parent: str | None = None


@dataclass(frozen=True)
class Entity:
    """A shop record type and its name in each storage backend. The first field is the primary key."""

    name: str
    collection: str
    key_prefix: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def table(self) -> str:
        return f"shop_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


USERS = Entity(
    name="users",
    collection="users",
    key_prefix="user",
    fields=(
        Field("user_id", ID),
        Field("name", TEXT),
        Field("email", TEXT),
        Field("created_at", TIME),
    ),
)
CATEGORIES = Entity(
    name="categories",
    collection="categories",
    key_prefix="category",
    fields=(Field("category_id", ID), Field("name", TEXT)),
)
PRODUCTS = Entity(
    name="products",
    collection="products",
    key_prefix="product",
    fields=(
        Field("product_id", ID),
        Field("name", TEXT),
        Field("category_id", ID, parent="categories"),
        Field("price", PRICE),
    ),
)
ORDERS = Entity(
    name="orders",
    collection="orders",
    key_prefix="order",
    fields=(
        Field("order_id", ID),
        Field("user_id", ID, parent="users"),
        Field("created_at", TIME),
        Field("status", TEXT),
    ),
)
ORDER_ITEMS = Entity(
    name="order_items",
    collection="orderItems",
    key_prefix="order_item",
    fields=(
        Field("order_item_id", ID),
        Field("order_id", ID, parent="orders"),
        Field("product_id", ID, parent="products"),
        Field("quantity", QUANTITY),
        Field("price", PRICE),
    ),
)

# Both tuples are in dependency order, parents first. The typed input has no users table.
SHOP_ENTITIES = (USERS, CATEGORIES, PRODUCTS, ORDERS, ORDER_ITEMS)
TYPED_SHOP_ENTITIES = (CATEGORIES, PRODUCTS, ORDERS, ORDER_ITEMS)

TABLE_SCHEMAS = {
    **{entity.table: entity.schema for entity in SHOP_ENTITIES},
    "shop_csv_records": "record_no bigint, source_name string, record_text string",
    "shop_csv_lines": "line_no bigint, source_name string, line_text string",
    "stock_ops": """
        op_id bigint, op string, product_id bigint, warehouse string, to_warehouse string,
        quantity bigint, buyer string, requested_at timestamp_ntz""",
    "roster_rows": "row_id bigint, entity string, group_id bigint, name string, c_val bigint",
    "roster_changes": """
        seq bigint, entity string, op string, row_id bigint, group_id bigint, name string, c_val bigint,
        db_user string, changed_at timestamp_ntz""",
    "roster_audit": """
        audit_id bigint, entity string, operation_type string, operation_timestamp timestamp_ntz,
        db_user string, old_id bigint, old_group_id bigint, old_name string, old_c_val bigint,
        new_id bigint, new_group_id bigint, new_name string, new_c_val bigint""",
    "schema_objects": """
        pair_id bigint, side string, schema_owner string, object_type string, object_name string,
        table_columns array<struct<column_name: string, data_type: string, data_length: int,
            data_precision: int, data_scale: int, nullable: string>>,
        table_constraints array<struct<constraint_name: string, constraint_type: string,
            column_names: array<string>, r_owner: string, r_constraint_name: string>>,
        index_table string, uniqueness string, index_columns array<string>, source_ddl string""",
    "api_requests": "request_id bigint, user_id string, requested_at timestamp_ntz, logged_at timestamp_ntz",
    "task_queue": """
        message_no bigint, queue_name string, message string, pushed_at timestamp_ntz,
        popped_at timestamp_ntz""",
    "outgoing_tasks": """
        task_type string, recipient string, subject string, body string, log_level string, log_message string""",
    "payroll": "employee_id bigint, month_salary decimal(12,2), bonus_percent decimal(6,2)",
}
