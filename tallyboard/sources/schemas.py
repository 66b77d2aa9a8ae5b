"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a changed upstream type
fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESOURCE = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("alias", T.StringType())]
)
RESOURCES = T.ArrayType(RESOURCE)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("quantity_per_unit", T.StringType()),
        T.StructField("list_price", T.DecimalType(12, 2)),
        T.StructField("discontinued", T.BooleanType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("required_date", T.TimestampNTZType()),
        T.StructField("shipped_date", T.TimestampNTZType()),
        T.StructField("ship_via", T.IntegerType()),
        T.StructField("freight", T.DecimalType(10, 2)),
        T.StructField("ship_city", T.StringType()),
        T.StructField("ship_country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DecimalType(4, 3)),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

TEXT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)
MANIFEST_FILES = TEXT_FILES
COMPONENT_FILES = TEXT_FILES

REGISTRY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("api_version", T.IntegerType()),
        T.StructField("required_resources", RESOURCES),
        T.StructField("owner", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

DEPLOY_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("commit_sha", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "manifest_files": MANIFEST_FILES,
    "component_files": COMPONENT_FILES,
    "registry": REGISTRY,
    "deploy_requests": DEPLOY_REQUESTS,
}

# Columns a published registry record carries (the publish output).
REGISTRY_RECORD_COLUMNS = [
    "id",
    "title",
    "description",
    "content",
    "api_version",
    "required_resources",
]
