"""Follow-up reports over the stored test table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalens.operators import dedup, followups
from qalens.sources.tables import read_table


def _tests(spark, d):
    return read_table(spark, d, "chatbot_tests")


def route_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followups.route_followups(_tests(spark, tables_dir), read_table(spark, tables_dir, "failure_routes"))


def followup_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followups.followup_backlog(route_followups(spark, tables_dir))


def recurring_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followups.recurring_failures(_tests(spark, tables_dir))


def retest_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followups.retest_comparison(_tests(spark, tables_dir))


def retest_chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followups.retest_chain_roots(_tests(spark, tables_dir))


def retest_fix_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of retested failures that pass now, per batch, to see whether fixes work."""
    return followups.retest_fix_rate(retest_comparison(spark, tables_dir))


def open_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions that still fail, and since which batch."""
    return followups.open_failures(_tests(spark, tables_dir))


def _corpus(spark, d):
    return dedup.union_corpora(read_table(spark, d, "qa_existing_2024"), read_table(spark, d, "qa_existing_2025"))


def db_gap_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followups.db_gap_candidates(_tests(spark, tables_dir), _corpus(spark, tables_dir))


def triage_knowledge_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tells unanswered questions that the corpus lacks from those whose answer was not found."""
    return followups.triage_knowledge_gaps(_tests(spark, tables_dir), _corpus(spark, tables_dir))


# Reference SQL (DuckDB dialect).

ROUTE_FOLLOWUPS_SQL = """
SELECT t.test_id, t.batch_id, t.category, t.question, t.failure_type, t.action_required, r.follow_up, r.owner_team
FROM chatbot_tests t LEFT JOIN failure_routes r ON t.failure_type = r.failure_type
WHERE t.evaluation = 'FAIL'
"""

FOLLOWUP_BACKLOG_SQL = f"""
SELECT batch_id, follow_up, owner_team, COUNT(*) AS failed_count, COUNT(action_required) AS with_action_count
FROM ({ROUTE_FOLLOWUPS_SQL}) GROUP BY batch_id, follow_up, owner_team
"""

RECURRING_FAILURES_SQL = """
SELECT question, COUNT(DISTINCT batch_id) AS fail_batches, MIN(batch_id) AS first_batch_id,
  MAX(batch_id) AS last_batch_id, COUNT(*) FILTER (WHERE failure_type = 'DB_GAP') AS db_gap_count
FROM chatbot_tests WHERE evaluation = 'FAIL' AND batch_id IS NOT NULL
GROUP BY question HAVING COUNT(DISTINCT batch_id) >= 2
"""

RETEST_COMPARISON_SQL = """
SELECT r.test_id, o.test_id AS original_test_id, r.batch_id, o.batch_id AS original_batch_id,
  r.evaluation, o.evaluation AS original_evaluation, r.chatbot_result, o.chatbot_result AS original_chatbot_result,
  CASE WHEN o.evaluation = 'FAIL' AND r.evaluation = 'PASS' THEN 'FIXED'
       WHEN o.evaluation = 'PASS' AND r.evaluation = 'FAIL' THEN 'REGRESSED'
       WHEN r.evaluation IS NOT NULL AND r.evaluation = o.evaluation THEN 'SAME'
       ELSE 'OTHER' END AS change
FROM chatbot_tests r JOIN chatbot_tests o ON r.retest_of_test_id = o.test_id
"""

RETEST_FIX_RATE_SQL = f"""
WITH c AS (
  SELECT batch_id, COUNT(*) AS retests, COUNT(*) FILTER (WHERE evaluation = 'PASS') AS p, COUNT(*) FILTER (WHERE evaluation = 'FAIL') AS f
  FROM ({RETEST_COMPARISON_SQL}) WHERE original_evaluation = 'FAIL' GROUP BY batch_id)
SELECT *, CAST((20000*p + p + f) // NULLIF(2*(p + f), 0) AS DOUBLE) / 100 AS fix_rate FROM c
"""

OPEN_FAILURES_SQL = """
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY question ORDER BY batch_id, test_id) AS n
  FROM chatbot_tests WHERE batch_id IS NOT NULL AND evaluation IN ('PASS', 'FAIL')),
s AS (SELECT *, MAX(CASE WHEN evaluation = 'PASS' THEN n ELSE 0 END) OVER (PARTITION BY question) AS passed FROM t)
SELECT question, arg_min(batch_id, n), COUNT(*), arg_max(test_id, n), arg_max(batch_id, n), last(failure_type ORDER BY n)
FROM s WHERE n > passed GROUP BY question
"""

RETEST_CHAIN_ROOTS_SQL = """
WITH RECURSIVE walk(test_id, cur, depth, path) AS (
  SELECT test_id, test_id, 0, [test_id] FROM chatbot_tests
  UNION ALL
  SELECT w.test_id, p.test_id, w.depth + 1, list_append(w.path, p.test_id)
  FROM walk w JOIN chatbot_tests c ON c.test_id = w.cur JOIN chatbot_tests p ON p.test_id = c.retest_of_test_id
  WHERE NOT list_contains(w.path, p.test_id)
), last AS (
  SELECT test_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY test_id
)
SELECT l.test_id,
  CASE WHEN looped THEN NULL ELSE l.cur END AS root_test_id,
  CAST(CASE WHEN looped THEN NULL ELSE l.depth END AS INTEGER) AS depth,
  looped OR c.retest_of_test_id IS NOT NULL AS broken
FROM (SELECT l.*, EXISTS (SELECT 1 FROM chatbot_tests c2 JOIN chatbot_tests p2 ON p2.test_id = c2.retest_of_test_id
                          WHERE c2.test_id = l.cur) AS looped FROM last l) l
JOIN chatbot_tests c ON c.test_id = l.cur
"""

_STRICT = "regexp_replace(lower(COALESCE({c}, '')), '[^\\p{{L}}\\p{{N}}_]', '', 'g')"

DB_GAP_CANDIDATES_SQL = f"""
WITH gaps AS (
  SELECT test_id, batch_id, question, {_STRICT.format(c='question')} AS question_norm
  FROM chatbot_tests WHERE failure_type = 'DB_GAP'),
keys AS (
  SELECT {_STRICT.format(c='question')} AS k FROM qa_existing_2024
  UNION SELECT {_STRICT.format(c='question')} FROM qa_existing_2025)
SELECT question_norm, arg_min(question, test_id) AS example_question, COUNT(*) AS gap_count,
  COUNT(DISTINCT batch_id) AS batch_count
FROM gaps WHERE question_norm <> '' AND question_norm NOT IN (SELECT k FROM keys)
GROUP BY question_norm
"""


RETEST_QUEUE_SQL = r"""
WITH qa AS (
  SELECT row_no, updated_at, regexp_replace(lower(question), '[^\p{L}\p{N}_]', '', 'g') AS key
  FROM qa_existing_2025 WHERE updated_at IS NOT NULL),
failed AS (
  SELECT *, coalesce(failure_type = 'DB_GAP', false) AS is_gap,
         regexp_replace(lower(question), '[^\p{L}\p{N}_]', '', 'g') AS key
  FROM chatbot_tests WHERE evaluation = 'FAIL'
  AND test_id NOT IN (SELECT retest_of_test_id FROM chatbot_tests WHERE retest_of_test_id IS NOT NULL)),
found AS (
  SELECT f.*, qa.row_no, qa.updated_at FROM failed f JOIN qa ON f.is_gap AND f.key = qa.key AND f.key <> ''
  UNION ALL
  SELECT f.*, qa.row_no, qa.updated_at FROM failed f JOIN answer_sources s USING (test_id) JOIN qa ON qa.row_no = s.row_no_2025
  WHERE NOT f.is_gap)
SELECT test_id, batch_id, question, failure_type, tested_at, row_no AS qa_row_no, updated_at
FROM found WHERE updated_at > tested_at
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY updated_at DESC, row_no) = 1
"""


def retest_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed tests worth asking again, as the QA row behind them has changed since."""
    names = ("chatbot_tests", "answer_sources", "qa_existing_2025")
    return followups.retest_queue(*(read_table(spark, tables_dir, name) for name in names))
