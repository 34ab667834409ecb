"""Every check finds the violations planted in made-up rows, and nothing else."""

from qalens.operators import checks
from qalens.schemas import CHATBOT_TESTS, TEST_EXPORTS


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_required_and_repeated_ids(spark):
    exports = _rows(
        spark, TEST_EXPORTS,
        {"row_no": 1, "test_id": "a", "question": "q"}, {"row_no": 2, "test_id": "a", "question": ""},
        {"row_no": 3, "question": "q"}, {"row_no": 4}, {"row_no": 5, "test_id": "A"},
    )
    assert _found(checks.required(exports)) == [(3, None, "test_id"), (4, None, "test_id"), (5, "A", "question")]
    assert _found(checks.repeated_values(exports, "test_id")) == [("a", 2), (None, 2)]


def test_stored_keys_values_links_and_lengths(spark):
    tests = _rows(
        spark, CHATBOT_TESTS,
        {"test_id": "1", "batch_id": "B202601", "question": "q", "evaluation": "PASS"},
        {"test_id": "2", "batch_id": "B202601", "question": "q", "evaluation": "pass", "retest_of_test_id": "1"},
        {"test_id": "2", "question": "q", "retest_of_test_id": "9"},
        {"question": "q", "evaluation": "FAIL", "category": "c" * 50 + "  "},
        {"test_id": "5", "batch_id": "B202602", "question": "q", "evaluation": "", "category": "c" * 51},
    )
    assert _found(checks.primary_key(tests.select("test_id"))) == [("2", 2), (None, 1)]
    assert _found(checks.unique_key(tests)) == [("B202601", "q", 2)]
    assert _found(checks.domain(tests, "t")) == [("t", "2", "pass"), ("t", "5", "")]
    assert _found(checks.foreign_key(tests)) == [("2", "9")]
    assert _found(checks.lengths(tests, "t", {"category": 50, "test_id": 20})) == [("t", "5", "category", 51)]
