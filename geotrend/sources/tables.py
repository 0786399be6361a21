"""Declared schemas and readers of the job's input tables.

Every reader names its schema, so a file that drifts fails loudly instead of
silently changing types, and Parquet scans prune to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEARCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SEARCH_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

TREND_STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

BASELINE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("geo", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("ema", T.DoubleType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)

NORMALIZED_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("geo", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_search_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_LOG_SCHEMA).parquet(path)


def read_search_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_MESSAGES_SCHEMA).parquet(path)


def read_trend_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TREND_STORE_SCHEMA).parquet(path)


def read_baseline_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BASELINE_STATE_SCHEMA).parquet(path)


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_search_log(spark, table_path(tables_dir, "search_log"))


def search_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_search_messages(spark, table_path(tables_dir, "search_messages"))


def trend_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trend_store(spark, table_path(tables_dir, "trend_store"))


def baseline_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_baseline_state(spark, table_path(tables_dir, "baseline_state"))
