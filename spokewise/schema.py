"""Declared schemas, keys, references and width rules of the nine retail tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
DISCOUNT = T.DecimalType(4, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "brands": _struct(("brand_id", T.LongType()), ("brand_name", T.StringType())),
    "categories": _struct(("category_id", T.LongType()), ("category_name", T.StringType())),
    "stores": _struct(
        ("store_id", T.LongType()),
        ("store_name", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("street", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("zip_code", T.IntegerType()),
    ),
    "staffs": _struct(
        ("staff_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("active", T.ByteType()),
        ("store_id", T.LongType()),
        ("manager_id", T.LongType()),
    ),
    "products": _struct(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("brand_id", T.LongType()),
        ("category_id", T.LongType()),
        ("model_year", T.IntegerType()),
        ("list_price", MONEY),
    ),
    "stocks": _struct(
        ("store_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
    ),
    "customers": _struct(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("street", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("zip_code", T.IntegerType()),
    ),
    "order_headers": _struct(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_status", T.ByteType()),
        ("order_date", T.DateType()),
        ("required_date", T.DateType()),
        ("shipped_date", T.DateType()),
        ("store_id", T.LongType()),
        ("staff_id", T.LongType()),
    ),
    "order_lines": _struct(
        ("order_id", T.LongType()),
        ("item_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("list_price", MONEY),
        ("discount", DISCOUNT),
    ),
}

# The nine tables in their declared order (parents before children).
TABLE_NAMES: tuple[str, ...] = (
    "brands",
    "categories",
    "stores",
    "staffs",
    "products",
    "stocks",
    "customers",
    "order_headers",
    "order_lines",
)

# Primary key of each table; rows equal in these columns are copies of one another.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "brands": ("brand_id",),
    "categories": ("category_id",),
    "stores": ("store_id",),
    "staffs": ("staff_id",),
    "products": ("product_id",),
    "stocks": ("store_id", "product_id"),
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_lines": ("order_id", "item_id"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "store_id", "stores", "store_id"),
    ("order_headers", "staff_id", "staffs", "staff_id"),
    ("staffs", "store_id", "stores", "store_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
    ("stocks", "store_id", "stores", "store_id"),
    ("stocks", "product_id", "products", "product_id"),
)

# Declared NOT NULL name columns.
NOT_NULL: tuple[tuple[str, str], ...] = (
    ("brands", "brand_name"),
    ("categories", "category_name"),
    ("stores", "store_name"),
    ("products", "product_name"),
)

# Declared character widths of string columns: names, emails and cities 100, streets and product
# names 255, phones 20, states 2. Brand and category names are not width-audited.
WIDTHS: dict[str, dict[str, int]] = {
    "stores": {"store_name": 100, "phone": 20, "email": 100, "street": 255, "city": 100, "state": 2},
    "staffs": {"first_name": 100, "last_name": 100, "email": 100, "phone": 20},
    "products": {"product_name": 255},
    "customers": {
        "first_name": 100,
        "last_name": 100,
        "phone": 20,
        "email": 100,
        "street": 255,
        "city": 100,
        "state": 2,
    },
}

# Order status codes and their labels.
STATUS_LABELS: dict[int, str] = {1: "Pending", 2: "Processing", 3: "Rejected", 4: "Completed"}
COMPLETED = 4
REJECTED = 3


def ddl(table: str) -> str:
    """Column list of a table as Spark DDL, for CREATE TABLE."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
