"""The stored QA corpus: a versioned table, by source, that takes up new QA pairs in one step."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from qalens.operators import dedup
from qalens.operators.curation import publishable_pairs
from qalens.plans.curation import CORPUS_SQL, CURATE_NEW_QA_SQL, TRIM_SQL
from qalens.schemas import QA_EXISTING_2025
from qalens.session import fresh_path, materialize
from qalens.sources.tables import read_table
from qalens.sources.versions import add_rows, read_version

log = logging.getLogger(__name__)


def start_corpus(corpus_2024: DataFrame, corpus_2025: DataFrame, table: str) -> None:
    """Write both yearly files as the first state of the corpus at ``table``, which must not exist."""
    dedup.union_corpora(corpus_2024, corpus_2025).write.partitionBy("source_db").parquet(table)


def read_corpus(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The corpus as of ``version``, by default the current one."""
    schema = f"source_db string, {', '.join(f'{c.name} {c.dataType.simpleString()}' for c in QA_EXISTING_2025)}"
    return read_version(spark, table, spark.createDataFrame([], schema).schema, version).select(*dedup.CORPUS_COLUMNS)


def publish_pairs(candidates: DataFrame, verdicts: DataFrame | None, table: str) -> int:
    """Add the curated candidates that have a final answer to the corpus; returns how many were added.

    They are curated against the corpus as it is, so publishing the same candidates again adds nothing. The
    next version lists the old files and the new ones; if the job fails, the corpus stays as it was.
    """
    spark = candidates.sparkSession
    pairs = materialize(publishable_pairs(dedup.curate(candidates, read_corpus(spark, table), verdicts)))
    added = pairs.count()
    if added:
        add_rows(pairs.selectExpr("*", "cast(null as string) as category", "cast(null as timestamp_ntz) as updated_at"), table, by="source_db")
    log.info("%d QA pairs published to %s", added, table)
    return added


def publish_new_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next corpus: both yearly files and the new pairs, written to a new folder in the shared scratch area."""
    table = fresh_path(spark, "corpus")
    files = (read_table(spark, tables_dir, name) for name in ("qa_existing_2024", "qa_existing_2025"))
    start_corpus(*files, table)
    publish_pairs(read_table(spark, tables_dir, "qa_candidates"), read_table(spark, tables_dir, "review_verdicts"), table)
    return read_corpus(spark, table).select("source_db", "row_no", "question", "answer")


# Reference SQL (DuckDB dialect).

PUBLISH_NEW_QA_SQL = f"""
SELECT source_db, row_no, question, answer FROM ({CORPUS_SQL})
UNION ALL
SELECT * FROM (
  SELECT 'QA_NEW', row_no, {TRIM_SQL.format(c='question_raw')}, {TRIM_SQL.format(c='answer_final')}
  FROM ({CURATE_NEW_QA_SQL}) WHERE question_norm <> '' AND {TRIM_SQL.format(c='answer_final')} <> ''
  QUALIFY row_number() OVER (PARTITION BY question_norm ORDER BY row_no) = 1)
"""
