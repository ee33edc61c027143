"""Declared schemas of every input, so no reader ever infers types."""

from pyspark.sql import types as T

# One line of a delivered order file, as stored in the order table.
CRATE_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("crate_type", T.StringType()),
        T.StructField("contact_data", T.StringType()),
        T.StructField("salesowners", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The seven fields of the delivered ';'-separated order file layout.
ORDER_FILE_FIELDS = [
    "order_id",
    "date",
    "company_id",
    "company_name",
    "crate_type",
    "contact_data",
    "salesowners",
]
ORDER_FILE = T.StructType([T.StructField(n, T.StringType()) for n in ORDER_FILE_FIELDS])

# One delivered invoice document with its whole text.
INVOICE_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# One announcement of the delivery manifest.
DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

# A contact object inside the order's contact field. Every field is read as
# text, so a JSON number such as a numeric postal code keeps its literal.
CONTACT = T.StructType(
    [
        T.StructField("contact_name", T.StringType()),
        T.StructField("contact_surname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("cp", T.StringType()),
    ]
)
CONTACTS = T.ArrayType(CONTACT)

INVOICE_FIELDS = ["id", "orderId", "companyId", "grossValue", "vat"]
INVOICE = T.StructType([T.StructField(n, T.StringType()) for n in INVOICE_FIELDS])

# Columns of the clean order table, in order.
CLEAN_ORDER_COLUMNS = [
    "order_id",
    "date",
    "company_id",
    "company_name",
    "crate_type",
    "salesowners",
    "contact_data_2",
    "right_format",
    "bad_format_reason",
    "contact_name",
    "contact_surname",
    "city",
    "cp",
]
