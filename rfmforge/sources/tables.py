"""Schema-checked readers for the invoice, upload, status and dimension tables.

Each reader checks that the required columns exist with a compatible type, then selects only
those columns so that the Parquet scan reads nothing else (column pruning reaches ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.functions.columns import parse_date, parse_number

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()
STRINGS = T.ArrayType(T.StringType())

# Raw invoice lines as loaded: the eight source columns plus the arrival time.
TXN_COLUMNS = {
    "InvoiceNo": STRING,
    "StockCode": STRING,
    "Description": STRING,
    "Quantity": INT,
    "InvoiceDate": TS,
    "UnitPrice": DOUBLE,
    "CustomerID": STRING,
    "Country": STRING,
    "LoadedAt": TS,
}
SOURCE_COLUMNS = [c for c in TXN_COLUMNS if c != "LoadedAt"]

# Merchant upload files: every cell as raw text, keyed by (UploadId, RowNo).
UPLOAD_COLUMNS = {
    "UploadId": LONG,
    "RowNo": INT,
    "InvoiceNo": STRING,
    "StockCode": STRING,
    "Description": STRING,
    "Quantity": STRING,
    "InvoiceDate": STRING,
    "UnitPrice": STRING,
    "CustomerID": STRING,
    "Country": STRING,
}

STATUS_COLUMNS = {
    "RunId": STRING,
    "CustomerID": STRING,
    "Status": STRING,
    "MerchantNote": STRING,
    "UpdatedAt": TS,
}

STRATEGY_COLUMNS = {
    "Segment": STRING,
    "LocalName": STRING,
    "OperationGroup": STRING,
    "PriorityLevel": STRING,
    "CustomerCharacteristics": STRING,
    "OperationGoal": STRINGS,
    "RecommendationReason": STRING,
    "Actions": STRINGS,
    "SuccessMetrics": STRINGS,
}

TEMPLATE_COLUMNS = {
    "Segment": STRING,
    "ShortMessage": STRING,
    "CareMessage": STRING,
    "RecommendedAction": STRING,
    "AvoidAction": STRING,
}

# Types that may be widened to the expected one without losing values.
_WIDENING = {
    (T.IntegerType, T.LongType), (T.ShortType, T.IntegerType), (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType), (T.ByteType, T.LongType), (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType), (T.LongType, T.DoubleType), (T.DecimalType, T.DoubleType),
}


class SchemaMismatchError(ValueError):
    """A table lacks a required column or holds it in an incompatible type."""


def check_columns(df: DataFrame, required: dict[str, T.DataType], table: str) -> DataFrame:
    """Select ``required`` columns in order, casting only safe widenings; raise otherwise."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaMismatchError(f"{table}: missing columns {missing}")
    cols = []
    for name, want in required.items():
        have = present[name]
        if have == want:
            cols.append(df[name])
        elif (type(have), type(want)) in _WIDENING:
            cols.append(df[name].cast(want).alias(name))
        else:
            raise SchemaMismatchError(f"{table}.{name}: expected {want.simpleString()}, "
                                      f"found {have.simpleString()}")
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, required: dict[str, T.DataType],
               table: str) -> DataFrame:
    return check_columns(spark.read.parquet(path), required, table)


def read_txn_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines (eight source columns plus LoadedAt)."""
    return read_table(spark, path, TXN_COLUMNS, "txn_lines")


def read_source_lines(spark: SparkSession, path: str) -> DataFrame:
    """The eight source columns of the raw invoice lines, without the arrival time."""
    return read_txn_lines(spark, path).select(*SOURCE_COLUMNS)


def read_transactions_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Invoice lines from CSV files with the eight source columns.

    Every cell is read as text (no schema inference over the data), then typed: Quantity as
    a whole number, UnitPrice as a decimal number, InvoiceDate in the accepted layouts; an
    unreadable cell becomes null instead of failing the read. Blank ids become null.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])
    cells = (spark.read.schema(text).option("header", header).option("mode", "PERMISSIVE")
             .option("encoding", "UTF-8").csv(path))
    qty = parse_number(F.col("Quantity"))
    return cells.select(
        "InvoiceNo", "StockCode", "Description",
        F.when(qty == F.floor(qty), qty).try_cast("int").alias("Quantity"),
        parse_date(F.col("InvoiceDate")).alias("InvoiceDate"),
        parse_number(F.col("UnitPrice")).alias("UnitPrice"),
        F.when(F.trim(F.col("CustomerID")) != "", F.col("CustomerID")).alias("CustomerID"),
        "Country")


def read_upload_cells(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, UPLOAD_COLUMNS, "upload_cells")


def read_status_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, STATUS_COLUMNS, "status_events")


def read_segment_strategies(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, STRATEGY_COLUMNS, "segment_strategies")


def read_message_templates(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TEMPLATE_COLUMNS, "message_templates")
