"""Record layouts of every layer of the sales lake.

Raw (Bronze) records are JSON objects with fourteen fields.  Silver adds the
ingestion stamp and the ingestion-day partition columns.  Gold is a star: one
fact table and three dimensions, whose column order is part of their format
because the CSV files carry no types and are bound by position on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen fields of a raw sales record, in the producer's order.
RECORD_FIELDS = [
    "transaction_id",
    "date",
    "store_id",
    "store_name",
    "city",
    "product_id",
    "product_name",
    "category",
    "customer_id",
    "customer_name",
    "quantity_sold",
    "unit_price",
    "total_amount",
    "payment_method",
]

# Fields a record must carry to be kept; an empty string counts as present.
KEY_FIELDS = ["transaction_id", "store_id", "product_id", "customer_id"]

NUMERIC_FIELDS = ["quantity_sold", "unit_price", "total_amount"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType()
            if name == "quantity_sold"
            else T.DoubleType()
            if name in ("unit_price", "total_amount")
            else T.StringType(),
        )
        for name in RECORD_FIELDS
    ]
)

PARTITION_COLUMNS = ["sales_year", "sales_month", "sales_day"]

# Silver columns after cleaning; `batch` identifies the raw batch a row came from.
SILVER_COLUMNS = ["batch"] + RECORD_FIELDS + ["ingested_at"] + PARTITION_COLUMNS

FACT_COLUMNS = [
    "transaction_id",
    "date",
    "store_id",
    "product_id",
    "customer_id",
    "quantity_sold",
    "unit_price",
    "total_amount",
    "payment_method",
]

# Dimension name -> (key, attribute columns).
DIMENSIONS = {
    "dim_store": ("store_id", ["store_name", "city"]),
    "dim_product": ("product_id", ["product_name", "category"]),
    "dim_customer": ("customer_id", ["customer_name"]),
}

STAR_TABLES = ["fact_sales", "dim_store", "dim_product", "dim_customer"]

# Warehouse DDL of the star tables: column name and SQL type, in load order of columns.
WAREHOUSE_COLUMNS = {
    "fact_sales": [
        ("transaction_id", "VARCHAR(50)"),
        ("date", "DATE"),
        ("store_id", "VARCHAR(20)"),
        ("product_id", "VARCHAR(20)"),
        ("customer_id", "VARCHAR(20)"),
        ("quantity_sold", "INT"),
        ("unit_price", "DOUBLE"),
        ("total_amount", "DOUBLE"),
        ("payment_method", "VARCHAR(50)"),
    ],
    "dim_store": [
        ("store_id", "VARCHAR(20)"),
        ("store_name", "VARCHAR(100)"),
        ("city", "VARCHAR(100)"),
    ],
    "dim_product": [
        ("product_id", "VARCHAR(20)"),
        ("product_name", "VARCHAR(100)"),
        ("category", "VARCHAR(50)"),
    ],
    "dim_customer": [
        ("customer_id", "VARCHAR(20)"),
        ("customer_name", "VARCHAR(100)"),
    ],
}


def star_schema(table: str) -> T.StructType:
    """Spark types of a star table, as used to read its CSV back."""
    fields = []
    for name, sql_type in WAREHOUSE_COLUMNS[table]:
        if sql_type == "DATE":
            dtype = T.DateType()
        elif sql_type == "INT":
            dtype = T.IntegerType()
        elif sql_type == "DOUBLE":
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def varchar_widths(table: str) -> dict[str, int]:
    """Maximum character width of each bounded text column of a star table."""
    widths = {}
    for name, sql_type in WAREHOUSE_COLUMNS[table]:
        if sql_type.startswith("VARCHAR("):
            widths[name] = int(sql_type[len("VARCHAR(") : -1])
    return widths
