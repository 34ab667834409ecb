"""Read the project's tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalens.schemas import CHATBOT_TESTS, SCHEMAS, STORED_COLUMNS
from qalens.sources.versions import read_version


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_stored_tests(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a stored test table (see ``versions``), or a plain Parquet folder."""
    return read_version(spark, path, CHATBOT_TESTS).select(*STORED_COLUMNS)
