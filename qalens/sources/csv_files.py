"""CSV files that spreadsheet users open directly: UTF-8 with byte-order mark, header, quoting.

Writing: the byte-order mark is written as the first character of the first header name, so
every part file starts with it; inner quotes are doubled; NULL is an empty unquoted field and
the empty string a quoted empty field (``""``); white space is never trimmed.

Reading: a declared schema, multi-line quoted values, and a NUL sentinel as the null marker so
that an empty unquoted field reads as NULL while ``""`` reads as the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "﻿"
NULL_SENTINEL = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV part files under ``path``; ``mode`` 'overwrite' replaces, 'errorifexists' refuses."""
    first = df.columns[0]
    (
        df.withColumnRenamed(first, BOM + first)
        .write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files (header, BOM, quoted multi-line fields) with a declared schema; malformed rows fail."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
