"""Profiles, checks and keep-first views of a raw test export against the stored test table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.operators import checks, loading, profile
from qalens.operators.profile import with_derived_batch
from qalens.schemas import STORED_LENGTH_LIMITS
from qalens.sources.tables import read_table


def _exports(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "test_exports")


def _stored(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "chatbot_tests")


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_shape(_exports(spark, tables_dir))


def non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.non_null_counts(_exports(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of evaluation, category, raw batch text and derived batch month."""
    e = _exports(spark, tables_dir)
    derived = with_derived_batch(e)
    return reduce(DataFrame.unionByName, [
        profile.value_counts(e, "evaluation", "evaluation"),
        profile.value_counts(e, "category", "category"),
        profile.value_counts(e, "batch_id", "batch_raw"),
        profile.value_counts(derived, "batch_id", "batch_month", drop_null=True),
    ])


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.preview_rows(_exports(spark, tables_dir))


def derive_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_derived_batch(_exports(spark, tables_dir)).select("row_no", "test_id", "tested_at", "batch_id")


def batch_question_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = with_derived_batch(_exports(spark, tables_dir))
    return profile.key_duplicates(d, ["batch_id", "question"]).select("row_no", "test_id", "batch_id", "question", "evaluation")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.dedup_keep_first(_exports(spark, tables_dir))


def dedup_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after keep-first, from one scan (distinct keys counted, NULL batch one value)."""
    d = with_derived_batch(_exports(spark, tables_dir))
    per_key = d.groupBy("batch_id", "question").agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.sum("c").cast("long").alias("before_count"), F.count(F.lit(1)).alias("after_count")).select(
        F.coalesce("before_count", F.lit(0)).alias("before_count"), "after_count",
        (F.coalesce("before_count", F.lit(0)) - F.col("after_count")).alias("removed_count"))


def new_rows_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = loading.dedup_keep_first(_exports(spark, tables_dir))
    return loading.new_rows_only(kept, _stored(spark, tables_dir))


def scan_stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.stored_keys(_stored(spark, tables_dir))


def skip_collected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.skip_collected(_exports(spark, tables_dir), _stored(spark, tables_dir))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.required(_exports(spark, tables_dir))


def check_input_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.repeated_values(_exports(spark, tables_dir), "test_id")


def _stored_plus_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _stored(spark, tables_dir)
    new = loading.new_rows_only(loading.dedup_keep_first(_exports(spark, tables_dir)), stored)
    return stored.select("test_id", "batch_id", "question").unionByName(new.select("test_id", "batch_id", "question"))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.primary_key(_stored_plus_new(spark, tables_dir))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unique_key(_stored_plus_new(spark, tables_dir))


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.domain(_exports(spark, tables_dir), "test_exports").unionByName(
        checks.domain(_stored(spark, tables_dir), "chatbot_tests"))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.foreign_key(_stored(spark, tables_dir))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = with_derived_batch(_exports(spark, tables_dir))
    return checks.lengths(exports, "test_exports", loading.EXPORT_LIMITS).unionByName(
        checks.lengths(_stored(spark, tables_dir), "chatbot_tests", STORED_LENGTH_LIMITS))


def approx_distinct_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct question texts per derived batch (HyperLogLog++, 0.5% standard error)."""
    d = with_derived_batch(_exports(spark, tables_dir))
    return d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("question", rsd=0.005).cast("long").alias("approx_questions"),
    )


def profile_test_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profile figures of an export as one long report: (section, item, value).

    Sections: shape, non_null, null, value:<profile>, preview (the first rows as JSON), dedup,
    duplicate_rows.
    """
    e = _exports(spark, tables_dir)
    derived = with_derived_batch(e)
    s = F.col
    shape = profile.table_shape(e).select(
        F.lit("shape").alias("section"), F.lit("n_rows").alias("item"), s("n_rows").cast("string").alias("value")
    ).union(profile.table_shape(e).select(F.lit("shape"), F.lit("columns"), F.array_join("columns", ",")))
    shape = shape.union(profile.table_shape(e).select(F.lit("shape"), F.lit("n_cols"), s("n_cols").cast("string")))
    preview = profile.preview_rows(e).select(
        F.lit("preview"), s("rank").cast("string"), F.to_json(F.struct(*e.columns), {"ignoreNullFields": "false"}))
    nn = profile.non_null_counts(e).select(F.lit("non_null"), "column_name", s("n").cast("string"))
    nulls = profile.null_counts([("test_exports", e, ["question"])]).select(F.lit("null"), "column_name", s("null_count").cast("string"))
    vc = value_counts(spark, tables_dir).select(F.concat(F.lit("value:"), "profile"), F.coalesce("value", F.lit("<NULL>")), s("n").cast("string"))
    eff = dedup_effect(spark, tables_dir).unpivot([], ["before_count", "after_count", "removed_count"], "item", "value").select(
        F.lit("dedup"), "item", s("value").cast("string"))
    dup = profile.key_duplicates(derived, ["batch_id", "question"]).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("duplicate_rows"), F.lit("batch_question"), s("n").cast("string"))
    surplus = profile.surplus_count(e, "test_id", skip_null=False).select(
        F.lit("duplicate_rows"), F.lit("surplus_test_id"), s("surplus_count").cast("string"))
    return reduce(lambda a, b: a.union(b), [shape, nn, nulls, vc, preview, eff, dup, surplus])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

DERIVED_BATCH_SQL_EXPR = (
    "COALESCE(try_strptime(batch_id, '%Y-%m-%d %H:%M:%S'), try_strptime(batch_id, '%Y-%m-%d'), "
    "try_strptime(batch_id, '%Y/%m/%d'))"
)

DERIVED_EXPORTS_SQL = f"""
SELECT row_no, test_id, 'B' || strftime({DERIVED_BATCH_SQL_EXPR}, '%Y%m') AS batch_id,
  CAST({DERIVED_BATCH_SQL_EXPR} AS TIMESTAMP) AS tested_at, source_type, category, question, answer_raw,
  chatbot_result, evaluation, failure_type, action_required, note
FROM test_exports
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT * FROM ({DERIVED_EXPORTS_SQL}) d
QUALIFY row_number() OVER (PARTITION BY batch_id, question ORDER BY row_no) = 1
"""

NEW_ROWS_ONLY_SQL = f"""
SELECT k.* FROM ({DEDUP_KEEP_FIRST_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM chatbot_tests s
                  WHERE s.batch_id IS NOT DISTINCT FROM k.batch_id AND s.question = k.question)
"""

TABLE_SHAPE_SQL = """
SELECT COUNT(*) AS n_rows, 12 AS n_cols,
  ['row_no', 'test_id', 'batch_id', 'source_type', 'category', 'question', 'answer_raw', 'chatbot_result',
   'evaluation', 'failure_type', 'action_required', 'note'] AS columns
FROM test_exports
"""

_EXPORT_COLUMNS = ["row_no", "test_id", "batch_id", "source_type", "category", "question", "answer_raw",
                   "chatbot_result", "evaluation", "failure_type", "action_required", "note"]

NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n FROM test_exports" for c in _EXPORT_COLUMNS)

VALUE_COUNTS_SQL = f"""
SELECT 'evaluation' AS profile, evaluation AS value, COUNT(*) AS n FROM test_exports GROUP BY evaluation
UNION ALL SELECT 'category', category, COUNT(*) FROM test_exports GROUP BY category
UNION ALL SELECT 'batch_raw', batch_id, COUNT(*) FROM test_exports GROUP BY batch_id
UNION ALL SELECT 'batch_month', batch_id, COUNT(*) FROM ({DERIVED_EXPORTS_SQL}) WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_no) AS INTEGER) AS rank, * FROM
  (SELECT * FROM test_exports ORDER BY row_no LIMIT 5)
"""

DERIVE_BATCH_SQL = f"SELECT row_no, test_id, tested_at, batch_id FROM ({DERIVED_EXPORTS_SQL})"

BATCH_QUESTION_DUPLICATES_SQL = f"""
SELECT row_no, test_id, batch_id, question, evaluation FROM ({DERIVED_EXPORTS_SQL})
QUALIFY COUNT(*) OVER (PARTITION BY batch_id, question) > 1
"""

DEDUP_KEEP_FIRST_COLUMNS_SQL = f"""
SELECT row_no, test_id, batch_id, tested_at, source_type, category, question, answer_raw, chatbot_result,
  evaluation, failure_type, action_required, note FROM ({DEDUP_KEEP_FIRST_SQL})
"""

DEDUP_EFFECT_SQL = f"""
SELECT (SELECT COUNT(*) FROM test_exports) AS before_count,
  (SELECT COUNT(*) FROM ({DEDUP_KEEP_FIRST_SQL})) AS after_count,
  (SELECT COUNT(*) FROM test_exports) - (SELECT COUNT(*) FROM ({DEDUP_KEEP_FIRST_SQL})) AS removed_count
"""

NEW_ROWS_ONLY_COLUMNS_SQL = f"""
SELECT row_no, test_id, batch_id, tested_at, source_type, category, question, answer_raw, chatbot_result,
  evaluation, failure_type, action_required, note FROM ({NEW_ROWS_ONLY_SQL})
"""

SCAN_STORED_KEYS_SQL = "SELECT test_id, batch_id, question FROM chatbot_tests"

SKIP_COLLECTED_SQL = """
SELECT row_no, test_id, batch_id, question FROM test_exports e
WHERE NOT EXISTS (SELECT 1 FROM chatbot_tests s WHERE s.test_id = e.test_id)
"""

CHECK_REQUIRED_SQL = """
SELECT row_no, test_id, CASE WHEN test_id IS NULL THEN 'test_id' ELSE 'question' END AS violation
FROM test_exports WHERE test_id IS NULL OR question IS NULL
"""

CHECK_INPUT_IDS_SQL = "SELECT test_id, COUNT(*) AS n FROM test_exports GROUP BY test_id HAVING COUNT(*) > 1"

_STORED_PLUS_NEW_SQL = f"""
SELECT test_id, batch_id, question FROM chatbot_tests
UNION ALL SELECT test_id, batch_id, question FROM ({NEW_ROWS_ONLY_SQL})
"""

CHECK_PRIMARY_KEY_SQL = f"""
SELECT test_id, COUNT(*) AS n FROM ({_STORED_PLUS_NEW_SQL}) GROUP BY test_id
HAVING test_id IS NULL OR COUNT(*) > 1
"""

CHECK_UNIQUE_KEY_SQL = f"""
SELECT batch_id, question, COUNT(*) AS n FROM ({_STORED_PLUS_NEW_SQL}) WHERE batch_id IS NOT NULL
GROUP BY batch_id, question HAVING COUNT(*) > 1
"""

CHECK_DOMAIN_SQL = """
SELECT 'test_exports' AS table_name, test_id, evaluation FROM test_exports
WHERE evaluation IS NOT NULL AND evaluation NOT IN ('PASS', 'PARTIAL', 'FAIL', 'REVIEW')
UNION ALL
SELECT 'chatbot_tests', test_id, evaluation FROM chatbot_tests
WHERE evaluation IS NOT NULL AND evaluation NOT IN ('PASS', 'PARTIAL', 'FAIL', 'REVIEW')
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT t.test_id, t.retest_of_test_id FROM chatbot_tests t
WHERE t.retest_of_test_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chatbot_tests o WHERE o.test_id = t.retest_of_test_id)
"""


def _length_sql(table: str, source: str, limits: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, test_id, '{c}' AS column_name, CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length "
        f"FROM {source} WHERE length(rtrim({c}, ' ')) > {n}"
        for c, n in limits.items()
    )


CHECK_LENGTHS_SQL = (
    _length_sql("test_exports", f"({DERIVED_EXPORTS_SQL})", loading.EXPORT_LIMITS)
    + " UNION ALL "
    + _length_sql("chatbot_tests", "chatbot_tests", STORED_LENGTH_LIMITS)
)

APPROX_DISTINCT_ROW_COUNT_SQL = f"""
SELECT batch_id, COUNT(*) AS row_count, COUNT(DISTINCT question) AS exact_questions
FROM ({DERIVED_EXPORTS_SQL}) GROUP BY batch_id
"""
