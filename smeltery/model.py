"""The e-commerce data model: tables, columns, keys and source database constraints."""

from typing import NamedTuple

CREATED_AT = "created_at"
UPDATED_AT = "updated_at"
INGESTED_AT = "ingestion_timestamp"

_TIMESTAMP_COLUMNS_DDL = f"{CREATED_AT} timestamp_ntz, {UPDATED_AT} timestamp_ntz"

SOURCE_SCHEMAS = {
    "customers": f"customer_id bigint, name string, email string, {_TIMESTAMP_COLUMNS_DDL}",
    "orders": f"order_id bigint, customer_id bigint, order_date date, amount decimal(10,2), {_TIMESTAMP_COLUMNS_DDL}",
    "products": f"product_id bigint, name string, description string, price decimal(10,2), {_TIMESTAMP_COLUMNS_DDL}",
    "order_items": f"order_item_id bigint, order_id bigint, product_id bigint, quantity int, {_TIMESTAMP_COLUMNS_DDL}",
}
BRONZE_SCHEMAS = {
    name: f"{ddl}, {INGESTED_AT} timestamp_ntz" for name, ddl in SOURCE_SCHEMAS.items()
}
LISTING_SCHEMA = "product_id string, product_name string, category string, price decimal(10,2), available boolean"

PRIMARY_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
    "order_items": "order_item_id",
}
TABLES = tuple(PRIMARY_KEYS)

MAX_TEXT_LENGTH = 255


class ForeignKey(NamedTuple):
    """A column in ``child`` that references the primary key of ``parent`` and has the same name."""

    child: str
    parent: str

    @property
    def column(self) -> str:
        return PRIMARY_KEYS[self.parent]

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


ORDER_CUSTOMER = ForeignKey("orders", "customers")
ITEM_ORDER = ForeignKey("order_items", "orders")
ITEM_PRODUCT = ForeignKey("order_items", "products")
FOREIGN_KEYS = (ORDER_CUSTOMER, ITEM_ORDER, ITEM_PRODUCT)
