"""Reports on stored answers: which are outdated, and how well each QA pair answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalens.operators import answers, dedup
from qalens.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    tests, sources, *files = (
        read_table(spark, tables_dir, name) for name in ("chatbot_tests", "answer_sources", "qa_existing_2024", "qa_existing_2025"))
    return tests, sources, dedup.union_corpora(*files)


def answer_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that tests showed to be outdated and that nobody has updated since: refresh these."""
    return answers.stale_answers(*_inputs(spark, tables_dir))


def answer_source_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every QA pair over the tests it answered, to find badly matched or bad answers."""
    return answers.source_quality(*_inputs(spark, tables_dir))


# Reference SQL (DuckDB dialect).

_PAIRS_SQL = """
SELECT test_id, 'QA2024' AS source_db, c.row_no, question, answer, CAST(NULL AS TIMESTAMP) AS updated_at
FROM answer_sources s JOIN qa_existing_2024 c ON s.row_no_2024 = c.row_no
UNION ALL
SELECT test_id, 'QA2025', c.row_no, question, answer, updated_at
FROM answer_sources s JOIN qa_existing_2025 c ON s.row_no_2025 = c.row_no
"""

ANSWER_STALENESS_SQL = f"""
SELECT source_db, row_no, p.question, answer, updated_at, COUNT(*) AS outdated_count, MAX(tested_at) AS last_failed_at
FROM chatbot_tests t JOIN ({_PAIRS_SQL}) p USING (test_id)
WHERE evaluation = 'FAIL' AND failure_type = 'OUTDATED_ANSWER' AND (updated_at IS NULL OR updated_at < tested_at)
GROUP BY ALL
"""

ANSWER_SOURCE_QUALITY_SQL = f"""
WITH counts AS (
  SELECT source_db, row_no, p.question, COUNT(*) AS n, COUNT(*) FILTER (WHERE evaluation = 'PASS') AS passed,
    COUNT(*) FILTER (WHERE evaluation = 'FAIL') AS failed,
    COUNT(*) FILTER (WHERE evaluation = 'FAIL' AND failure_type = 'WRONG_MATCH') AS wrong
  FROM chatbot_tests t JOIN ({_PAIRS_SQL}) p USING (test_id)
  WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED' GROUP BY ALL)
SELECT *, CAST((20000*passed + passed + failed) // NULLIF(2*(passed + failed), 0) AS DOUBLE) / 100 FROM counts
"""
