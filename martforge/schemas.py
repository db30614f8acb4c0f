"""Declared schemas of the raw sale rows, the stream and the sink names.

Schemas are fixed and explicit: nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 50 columns of a sale-line export, in file order, with their typed form.
SOURCE_FIELDS: list[tuple[str, DataType]] = [
    ("id", IntegerType()),
    ("customer_first_name", StringType()),
    ("customer_last_name", StringType()),
    ("customer_age", IntegerType()),
    ("customer_email", StringType()),
    ("customer_country", StringType()),
    ("customer_postal_code", StringType()),
    ("customer_pet_type", StringType()),
    ("customer_pet_name", StringType()),
    ("customer_pet_breed", StringType()),
    ("seller_first_name", StringType()),
    ("seller_last_name", StringType()),
    ("seller_email", StringType()),
    ("seller_country", StringType()),
    ("seller_postal_code", StringType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("product_price", DecimalType(10, 2)),
    ("product_quantity", IntegerType()),
    ("sale_date", StringType()),
    ("sale_customer_id", LongType()),
    ("sale_seller_id", LongType()),
    ("sale_product_id", LongType()),
    ("sale_quantity", IntegerType()),
    ("sale_total_price", DecimalType(12, 2)),
    ("store_name", StringType()),
    ("store_location", StringType()),
    ("store_city", StringType()),
    ("store_state", StringType()),
    ("store_country", StringType()),
    ("store_phone", StringType()),
    ("store_email", StringType()),
    ("pet_category", StringType()),
    ("product_weight", DecimalType(10, 2)),
    ("product_color", StringType()),
    ("product_size", StringType()),
    ("product_brand", StringType()),
    ("product_material", StringType()),
    ("product_description", StringType()),
    ("product_rating", DecimalType(3, 1)),
    ("product_reviews", IntegerType()),
    ("product_release_date", StringType()),
    ("product_expiry_date", StringType()),
    ("supplier_name", StringType()),
    ("supplier_contact", StringType()),
    ("supplier_email", StringType()),
    ("supplier_phone", StringType()),
    ("supplier_address", StringType()),
    ("supplier_city", StringType()),
    ("supplier_country", StringType()),
]

SOURCE_COLUMNS: list[str] = [name for name, _ in SOURCE_FIELDS]
SOURCE_TYPES: dict[str, DataType] = dict(SOURCE_FIELDS)

# Typed raw table: the 50 source columns plus the file each row came from.
RAW_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in SOURCE_FIELDS]
    + [StructField("source_file", StringType(), True)]
)

TEXT_COLUMNS: list[str] = [n for n, t in SOURCE_FIELDS if isinstance(t, StringType)]

# The four country roles of a sale row.
COUNTRY_ROLES: list[str] = [
    "customer_country",
    "seller_country",
    "store_country",
    "supplier_country",
]

# Raw order of the main source: file name, then line number in the file.
RAW_ORDER: list[str] = ["source_file", "id"]

# Topic messages: every source column as text plus the running sale number.
MESSAGE_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in SOURCE_COLUMNS]
    + [StructField("global_sale_id", StringType(), True)]
)

TOPIC_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("kafka_ts", TimestampType(), True),
        StructField("msg_key", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

# Declared maximum text lengths of the relational source table, in characters.
# Columns not listed (the product description) are unlimited.
TEXT_LIMITS: dict[str, int] = {
    "customer_first_name": 100,
    "customer_last_name": 100,
    "customer_email": 200,
    "customer_country": 100,
    "customer_postal_code": 50,
    "customer_pet_type": 50,
    "customer_pet_name": 100,
    "customer_pet_breed": 100,
    "seller_first_name": 100,
    "seller_last_name": 100,
    "seller_email": 200,
    "seller_country": 100,
    "seller_postal_code": 50,
    "product_name": 200,
    "product_category": 100,
    "sale_date": 20,
    "store_name": 200,
    "store_location": 200,
    "store_city": 100,
    "store_state": 100,
    "store_country": 100,
    "store_phone": 50,
    "store_email": 200,
    "pet_category": 50,
    "product_color": 50,
    "product_size": 50,
    "product_brand": 100,
    "product_material": 100,
    "product_release_date": 20,
    "product_expiry_date": 20,
    "supplier_name": 200,
    "supplier_contact": 200,
    "supplier_email": 200,
    "supplier_phone": 50,
    "supplier_address": 300,
    "supplier_city": 100,
    "supplier_country": 100,
}

# Sink names of the six ranked marts: relational table / document collection,
# key-value prefix with its id column and rank score column, and graph label.
MART_SINKS: dict[str, dict[str, str]] = {
    "report_product_sales": {
        "prefix": "report:product_sales",
        "id": "product_id",
        "score": "rank_by_sales",
        "label": "ReportProductSales",
    },
    "report_customer_sales": {
        "prefix": "report:customer_sales",
        "id": "customer_id",
        "score": "rank_by_spend",
        "label": "ReportCustomerSales",
    },
    "report_time_sales": {
        "prefix": "report:time_sales",
        "id": "year_month",
        "score": "sale_month",
        "label": "ReportTimeSales",
    },
    "report_store_sales": {
        "prefix": "report:store_sales",
        "id": "store_id",
        "score": "rank_by_revenue",
        "label": "ReportStoreSales",
    },
    "report_supplier_sales": {
        "prefix": "report:supplier_sales",
        "id": "supplier_id",
        "score": "rank_by_revenue",
        "label": "ReportSupplierSales",
    },
    "report_product_quality": {
        "prefix": "report:product_quality",
        "id": "product_id",
        "score": "rank_by_rating_desc",
        "label": "ReportProductQuality",
    },
}

# Source tags of the two federated systems: (src number, system name).
SECOND_SYSTEM = (1, "clickhouse")
MAIN_SYSTEM = (2, "postgresql")
