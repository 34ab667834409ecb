"""Tables of Parquet files, partitioned by one column, that change in one step.

A change writes its rows to a new folder, such as ``load=<id>/batch_id=<batch>/``, which no reader looks at yet. Then
a small file appears below ``_versions/``: the list of all partition folders of the table's new state. Its
rename is the switch. If a job fails before it, readers still see the old state, complete and unchanged.
Partitions that a change doesn't touch are listed again, not copied. Earlier versions stay readable.

A plain Parquet folder partitioned by that column is such a table without versions; the first change adds
them. There can be one writer at a time: of two, the later one fails at the switch.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from qalens.session import path_exists

VERSIONS = "_versions"


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    fs, at = _file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(at)]


def latest_version(spark: SparkSession, table: str) -> int:
    """Number of the table's current version; 0 if it has none."""
    return max((int(name) for name in _names(spark, f"{table}/{VERSIONS}") if name.isdigit()), default=0)


def partitions(spark: SparkSession, table: str, version: int) -> list[str]:
    """Partition folders of a version, relative to the table; version 0 is the plain folder."""
    if version:
        return [row.value for row in spark.read.text(f"{table}/{VERSIONS}/{version:08d}").collect()]
    names = _names(spark, table)
    if any(name.endswith(".parquet") for name in names):
        raise ValueError(f"{table} is not partitioned")
    return [name for name in names if "=" in name and not name.startswith("load=")]


def read_version(spark: SparkSession, table: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the current one."""
    version = latest_version(spark, table) if version is None else version
    if not version and any(name.endswith(".parquet") for name in _names(spark, table)):
        return spark.read.schema(schema).parquet(table)
    parts = partitions(spark, table, version)
    scans = []
    for in_loads in (True, False):  # folders at two depths are two scans
        paths = [f"{table}/{part}" for part in parts if part.startswith("load=") == in_loads]
        if paths:
            scans.append(spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.names))
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], schema)


def switch(spark: SparkSession, table: str, version: int, parts: list[str]) -> None:
    """Make ``parts`` the table's current partitions, in one step."""
    target = f"{table}/{VERSIONS}/{version:08d}"
    draft = f"{table}/{VERSIONS}/.{uuid.uuid4().hex}"
    fs, draft_path = _file_system(spark, draft)
    out = fs.create(draft_path, False)
    out.write(bytearray("\n".join(parts).encode()))
    out.close()
    if path_exists(spark, target) or not fs.rename(draft_path, _file_system(spark, target)[1]):
        raise RuntimeError(f"{table} was changed by another job; nothing was changed by this one")


def add_rows(rows: DataFrame, table: str, replace_batches: bool = False, by: str = "batch_id") -> None:
    """Add ``rows`` to the table, partitioned ``by`` a column; ``replace_batches`` drops the old rows of every batch that ``rows`` has."""
    spark, load = rows.sparkSession, f"load={uuid.uuid4().hex}"
    version = latest_version(spark, table)
    old = partitions(spark, table, version)
    rows.hint("rebalance", by).write.partitionBy(by).parquet(f"{table}/{load}")
    new = [name for name in _names(spark, f"{table}/{load}") if name.startswith(f"{by}=")]
    if new:
        kept = [part for part in old if not (replace_batches and part.rsplit("/", 1)[-1] in new)]
        switch(spark, table, version + 1, kept + [f"{load}/{name}" for name in new])
