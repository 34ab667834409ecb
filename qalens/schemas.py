"""Declared schemas of the tables the jobs read and write.

Ids and labels are read as strings so that leading zeros and text such as ``NA`` survive,
and only a truly missing value becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QA_CANDIDATES = _struct(
    ("row_no", L), ("qa_id", S), ("source_type", S), ("source_id", S), ("question_raw", S),
    ("answer_raw", S), ("answer_clean", S), ("confirm_status", S), ("answer_final", S), ("note", S),
)

QA_EXISTING_2024 = _struct(("row_no", L), ("question", S), ("answer", S), ("category", S))
QA_EXISTING_2025 = _struct(
    ("row_no", L), ("question", S), ("answer", S), ("category", S), ("updated_at", NTZ),
)

REVIEW_VERDICTS = _struct(
    ("row_no", L), ("qa_id", S), ("review_result", S), ("review_note", S), ("reviewer", S),
    ("reviewed_at", NTZ),
)

TEST_EXPORTS = _struct(
    ("row_no", L), ("test_id", S), ("batch_id", S), ("source_type", S), ("category", S),
    ("question", S), ("answer_raw", S), ("chatbot_result", S), ("evaluation", S),
    ("failure_type", S), ("action_required", S), ("note", S),
)

CHATBOT_TESTS = _struct(
    ("test_id", S), ("batch_id", S), ("tested_at", NTZ), ("source_type", S), ("category", S),
    ("question", S), ("answer_raw", S), ("chatbot_result", S), ("evaluation", S),
    ("failure_type", S), ("action_required", S), ("note", S), ("collection_status", S),
    ("retest_of_test_id", S),
)

COLLECTION_ATTEMPTS = _struct(
    ("attempt_id", L), ("test_id", S), ("batch_id", S), ("attempted_at", NTZ), ("logged_at", NTZ),
    ("retry_no", T.IntegerType()), ("outcome", S), ("chatbot_result", S),
    ("latency_ms", T.IntegerType()), ("worker", S), ("error_detail", S),
)

FAILURE_ROUTES = _struct(
    ("failure_type", S), ("follow_up", S), ("default_action", S), ("owner_team", S),
)

FUZZY_REVIEW = _struct(
    ("row_no", L), ("qa_id", S), ("new_question", S), ("matched_question", S), ("source_db", S),
    ("similarity", T.DoubleType()), ("review_result", S), ("review_note", S),
)

ANSWER_SOURCES = _struct(
    ("test_id", S), ("row_no_2024", L), ("row_no_2025", L), ("match_score", T.DoubleType()), ("match_mode", S),
)

REVIEWED_MATCHES = _struct(
    ("row_no", L), ("qa_id", S), ("new_question", S), ("matched_question", S), ("source_db", S),
    ("review_result", S), ("reviewer", S), ("reviewed_at", NTZ),
)

SCHEMAS: dict[str, T.StructType] = {
    "qa_candidates": QA_CANDIDATES,
    "qa_existing_2024": QA_EXISTING_2024,
    "qa_existing_2025": QA_EXISTING_2025,
    "review_verdicts": REVIEW_VERDICTS,
    "test_exports": TEST_EXPORTS,
    "chatbot_tests": CHATBOT_TESTS,
    "collection_attempts": COLLECTION_ATTEMPTS,
    "failure_routes": FAILURE_ROUTES,
    "answer_sources": ANSWER_SOURCES,
    "reviewed_matches": REVIEWED_MATCHES,
}

# Columns of the stored test table, in table order.
STORED_COLUMNS = [f.name for f in CHATBOT_TESTS.fields]

# What a column of the stored test table holds if an input lacks it; NULL unless stated.
STORED_DEFAULTS = {"collection_status": "SUCCESS"}

# Allowed values of chatbot_tests.evaluation (NULL is also allowed).
EVALUATIONS = ["PASS", "PARTIAL", "FAIL", "REVIEW"]

# Character limits of the stored table's VARCHAR columns.
STORED_LENGTH_LIMITS = {
    "test_id": 20,
    "batch_id": 20,
    "source_type": 30,
    "category": 50,
    "chatbot_result": 30,
    "evaluation": 20,
    "failure_type": 30,
    "action_required": 30,
    "collection_status": 20,
    "retest_of_test_id": 20,
}

# The nine columns of a managed QA set, in order.
MANAGED_QA_COLUMNS = [
    "qa_id", "source_type", "source_id", "question_raw", "answer_raw", "answer_clean",
    "confirm_status", "answer_final", "note",
]

# Labels of the two yearly corpus files, oldest first; the order decides "first" on ties.
CORPUS_LABELS = ["QA2024", "QA2025"]
#: Source of the pairs that curation adds to the corpus.
PUBLISHED_LABEL = "QA_NEW"
