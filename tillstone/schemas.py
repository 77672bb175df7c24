"""Schemas for all of the library's inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampType()
PRICE = DecimalType(10, 2)
TOTAL = DecimalType(31, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SILVER = {
    "regions": _build_schema(region_id=ID, region_name=TEXT, country=TEXT),
    "customers": _build_schema(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        region_id=ID,
        signup_date=DAY,
        modified_date=TIME,
    ),
    "products": _build_schema(
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        unit_price=PRICE,
        modified_date=TIME,
    ),
    "orders": _build_schema(
        order_id=ID, customer_id=ID, order_date=DAY, status=TEXT, modified_date=TIME
    ),
    "order_details": _build_schema(
        order_detail_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=IntegerType(),
        unit_price=PRICE,
        modified_date=TIME,
    ),
}

SOURCE_TABLES = tuple(SILVER)
MASTER_DATA = ("regions", "customers", "products")

# Tables whose extracts contain multiple versions of a record.
VERSIONED_TABLES = ("customers", "orders", "order_details")

# The business key of a source table is its first column.
KEYS = {name: schema.names[0] for name, schema in SILVER.items()}

# Bronze has the same columns as Silver, but all non-ID columns are raw strings.
BRONZE = {
    name: _build_schema(
        **{field.name: ID if field.dataType == ID else TEXT for field in schema}
    )
    for name, schema in SILVER.items()
}

# Incremental changes arrive in numbered batches, except for products, which always arrive as a full snapshot.
INCOMING = {
    "products": BRONZE["products"],
    **{
        name: StructType([*BRONZE[name], StructField("batch_no", IntegerType())])
        for name in VERSIONED_TABLES
    },
}

SALES_DAILY = _build_schema(
    order_date=DAY,
    total_sales=TOTAL,
    total_orders=LongType(),
    total_quantity=LongType(),
)

INGEST_CONTROL = _build_schema(
    table_name=TEXT,
    source_type=TEXT,
    source_object=TEXT,
    watermark_column=TEXT,
    target_path=TEXT,
    load_type=TEXT,
    is_active=BooleanType(),
)

SOURCE_FILES = _build_schema(
    file_id=ID, source_object=TEXT, delivery_date=DAY, csv_text=TEXT
)
