"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable across files and scales
(no inference pass over the data) and lets Catalyst prune columns.
"""

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("geo_code", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("street", T.StringType()),
    ]
)

ISSUERS = T.StructType(
    [
        T.StructField("issuer_id", T.LongType()),
        T.StructField("ruc", T.StringType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("legal_name", T.StringType()),
        T.StructField("trade_name", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("void_counter", T.LongType()),
    ]
)

MONEY = T.DecimalType(18, 2)

VOUCHERS = T.StructType(
    [
        T.StructField("voucher_id", T.LongType()),
        T.StructField("issuer_id", T.LongType()),
        T.StructField("doc_type", T.IntegerType()),
        T.StructField("series", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("voided_at", T.TimestampNTZType()),
        T.StructField("customer_id_type", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("xml_path", T.StringType()),
        T.StructField("cdr_path", T.StringType()),
    ]
)

VOUCHER_COLUMNS = [f.name for f in VOUCHERS.fields]

VOUCHER_TOTALS = T.StructType(
    [
        T.StructField("voucher_id", T.LongType()),
        T.StructField("taxed", MONEY),
        T.StructField("exempt", MONEY),
        T.StructField("unaffected", MONEY),
        T.StructField("igv", MONEY),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("entry", T.StringType()),
        T.StructField("ruc", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("payload_2", T.BinaryType()),
        T.StructField("void_reason", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("issuer_id", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("voucher_id", T.LongType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("cdr_code", T.StringType()),
        T.StructField("notes", T.ArrayType(T.StringType())),
        T.StructField("cdr_zip", T.BinaryType()),
        T.StructField("body", T.StringType()),
    ]
)

ARTIFACTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ruc", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLES = {
    "issuers": ISSUERS,
    "vouchers": VOUCHERS,
    "voucher_totals": VOUCHER_TOTALS,
    "submissions": SUBMISSIONS,
    "responses": RESPONSES,
    "artifacts": ARTIFACTS,
}
