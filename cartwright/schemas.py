"""Schemas and rules of the export file and the six store tables, declared once as data."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# The 26 export columns in file order, with the CSV display header of each and the
# type it is stored as. Text columns carry their length limit in characters.
EXPORT_COLUMNS = [
    # (column, display header, kind, limit)
    ("order_name", "Name", "text", 50),
    ("email", "Email", "text", 255),
    ("first_name", "First Name", "text", 100),
    ("last_name", "Last Name", "text", 100),
    ("phone", "Phone", "text", 50),
    ("address1", "Address1", "text", 255),
    ("address2", "Address2", "text", 255),
    ("city", "City", "text", 100),
    ("province_code", "Province Code", "text", 10),
    ("country_code", "Country Code", "text", 10),
    ("zip", "Zip", "text", 20),
    ("created_at", "Created At", "timestamp", None),
    ("financial_status", "Financial Status", "text", 50),
    ("fulfillment_status", "Fulfillment Status", "text", 50),
    ("subtotal", "Subtotal", "money", None),
    ("tax", "Tax", "money", None),
    ("shipping", "Shipping", "money", None),
    ("discount", "Discount", "money", None),
    ("total", "Total", "money", None),
    ("line_quantity", "Lineitem Quantity", "int", None),
    ("line_price", "Lineitem Price", "money", None),
    ("line_discount", "Lineitem Discount", "money", None),
    ("line_sku", "Lineitem SKU", "text", 100),
    ("line_title", "Lineitem Name", "text", 255),
    ("line_variant", "Lineitem Variant", "text", 100),
    ("sales_channel", "Sales Channel", "text", 50),
]

EXPORT_FIELDS = [c for c, _, _, _ in EXPORT_COLUMNS]
EXPORT_HEADER = [h for _, h, _, _ in EXPORT_COLUMNS]
TEXT_LIMITS = {c: n for c, _, kind, n in EXPORT_COLUMNS if kind == "text"}
CONVERTED = {c: kind for c, _, kind, _ in EXPORT_COLUMNS if kind != "text"}

# Export columns that the store requires once converted (NOT NULL in the store).
REQUIRED_EXPORT = [
    "order_name", "email", "address1", "city", "country_code", "created_at",
    "financial_status", "fulfillment_status", "subtotal", "tax", "shipping", "discount",
    "total", "line_quantity", "line_price", "line_sku", "line_title", "sales_channel",
]
# Export money columns that must not be negative.
NON_NEGATIVE_EXPORT = ["subtotal", "tax", "shipping", "discount", "total", "line_price",
                       "line_discount"]

RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_FIELDS])


# The six store tables. The first column of each is its id.
STORE_SCHEMAS = {
    "channels": T.StructType([
        T.StructField("channel_id", T.LongType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("shopify_customer_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "addresses": T.StructType([
        T.StructField("address_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("address1", T.StringType()),
        T.StructField("address2", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("province_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("variant_title", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("shopify_order_name", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("financial_status", T.StringType()),
        T.StructField("fulfillment_status", T.StringType()),
        T.StructField("subtotal", MONEY),
        T.StructField("tax_amount", MONEY),
        T.StructField("shipping_fee", MONEY),
        T.StructField("total_discount", MONEY),
        T.StructField("total_price", MONEY),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("item_discount", MONEY),
    ]),
}
STORE_TABLES = list(STORE_SCHEMAS)
ID_COLUMN = {name: schema.fields[0].name for name, schema in STORE_SCHEMAS.items()}

# Columns the store requires (NOT NULL), besides each table's id.
REQUIRED = {
    "channels": ["channel_name"],
    "customers": ["email"],
    "addresses": ["address1", "city", "country_code"],
    "products": ["sku", "title", "unit_price"],
    "orders": ["shopify_order_name", "order_date", "financial_status", "fulfillment_status",
               "subtotal", "tax_amount", "shipping_fee", "total_discount", "total_price"],
    "order_items": ["quantity", "unit_price"],
}

# Columns whose values must be unique: each table's id plus the natural keys.
UNIQUE = {
    "channels": ["channel_id", "channel_name"],
    "customers": ["customer_id", "email", "shopify_customer_id"],
    "addresses": ["address_id"],
    "products": ["product_id", "sku"],
    "orders": ["order_id", "shopify_order_name"],
    "order_items": ["order_item_id"],
}

# Length limits of the store's text columns: those of the export columns that fill them.
STORE_TEXT_LIMITS = {
    table: {column: TEXT_LIMITS[source] for column, source in columns.items()} for table, columns in {
        "channels": {"channel_name": "sales_channel"},
        "customers": {"email": "email", "first_name": "first_name", "last_name": "last_name", "phone": "phone"},
        "addresses": {"address1": "address1", "address2": "address2", "city": "city", "province_code": "province_code",
                      "country_code": "country_code", "zip_code": "zip"},
        "products": {"sku": "line_sku", "title": "line_title", "variant_title": "line_variant"},
        "orders": {"shopify_order_name": "order_name", "financial_status": "financial_status",
                   "fulfillment_status": "fulfillment_status"},
        "order_items": {},
    }.items()}
STORE_TEXT_LIMITS["customers"]["shopify_customer_id"] = 50  # no export column fills it

# Money columns that must be 0 or more, and the quantity that must be above 0.
NON_NEGATIVE = {
    "products": ["unit_price"],
    "orders": ["subtotal", "tax_amount", "shipping_fee", "total_discount", "total_price"],
    "order_items": ["unit_price", "item_discount"],
}
POSITIVE = {"order_items": ["quantity"]}

# Foreign keys: (child table, column, parent table, parent column, on parent delete).
FOREIGN_KEYS = [
    ("addresses", "customer_id", "customers", "customer_id", "cascade"),
    ("orders", "customer_id", "customers", "customer_id", "restrict"),
    ("orders", "channel_id", "channels", "channel_id", "restrict"),
    ("order_items", "order_id", "orders", "order_id", "cascade"),
    ("order_items", "product_id", "products", "product_id", "restrict"),
]

# Texts that stand for columns which a feed of export lines lacks: the defaults of the store.
FEED_DEFAULTS = {"financial_status": "pending", "fulfillment_status": "unfulfilled",
                 "tax": "0.00", "shipping": "0.00", "discount": "0.00", "line_discount": "0.00"}

# Names under which the four revenue reports are registered.
REPORT_VIEWS = {
    "channel_performance": "view_channel_performance",
    "customer_lifetime_value": "view_customer_lifetime_value",
    "product_sales_performance": "view_product_sales_performance",
    "monthly_revenue_growth": "view_monthly_revenue_growth",
}
