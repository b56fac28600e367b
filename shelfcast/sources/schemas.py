"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

SALES_LINE_SCHEMA = {
    "date_": "date",
    "city_name": "string",
    "order_id": "bigint",
    "cart_id": "bigint",
    "dim_customer_key": "bigint",
    "procured_quantity": "int",
    "unit_selling_price": "decimal(10,2)",
    "total_discount_amount": "decimal(10,2)",
    "product_id": "bigint",
    "total_weighted_landing_price": "decimal(14,6)",
}

PRODUCT_SCHEMA = {
    "product_id": "bigint",
    "product_name": "string",
    "unit": "string",
    "product_type": "string",
    "brand_name": "string",
    "manufacturer_name": "string",
    "l0_category": "string",
    "l1_category": "string",
    "l2_category": "string",
    "l0_category_id": "bigint",
    "l1_category_id": "bigint",
    "l2_category_id": "bigint",
}
PRODUCT_ATTRIBUTES = [name for name in PRODUCT_SCHEMA if name != "product_id"]
CATEGORY_IDS = ["l0_category_id", "l1_category_id", "l2_category_id"]

# Timestamps are UTC and read as timestamp_ntz, so results do not depend on the session time zone.
TABLE_SCHEMAS = {
    "raw_sales": {
        "id": "bigint",
        "unnamed_0_1": "bigint",
        "unnamed_0": "bigint",
        **SALES_LINE_SCHEMA,
    },
    "raw_products": {"unnamed_0": "bigint", **PRODUCT_SCHEMA},
    "sales_feed": {
        "change_id": "bigint",
        "received_at": "timestamp_ntz",
        "id": "bigint",
        **SALES_LINE_SCHEMA,
    },
    "product_updates": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "deleted": "boolean",
        **PRODUCT_SCHEMA,
    },
    "sales_csv": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "products_csv": {"line_id": "bigint", "line": "string"},
    "service_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "endpoint": "string",
        "product_id": "bigint",
        "category_id": "bigint",
        "upcoming_discount": "boolean",
    },
    "stock_counts": {
        "count_id": "bigint",
        "counted_at": "timestamp_ntz",
        "product_id": "bigint",
        "city_name": "string",
        "on_hand": "int",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
