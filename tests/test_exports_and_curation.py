"""Export profiles, checks, keep-first and curation views against their reference SQL."""

import pytest

from qalens.plans import curation as C
from qalens.plans import exports as X
from qalens.schemas import TEST_EXPORTS
from tests.helpers import assert_same_rows, df_rows, duck_rows, tables_dir

CASES = [
    ("table_shape", X.table_shape, X.TABLE_SHAPE_SQL),
    ("non_null_counts", X.non_null_counts, X.NON_NULL_COUNTS_SQL),
    ("value_counts", X.value_counts, X.VALUE_COUNTS_SQL),
    ("preview_rows", X.preview_rows, X.PREVIEW_ROWS_SQL),
    ("derive_batch", X.derive_batch, X.DERIVE_BATCH_SQL),
    ("batch_question_duplicates", X.batch_question_duplicates, X.BATCH_QUESTION_DUPLICATES_SQL),
    ("dedup_keep_first", X.dedup_keep_first, X.DEDUP_KEEP_FIRST_COLUMNS_SQL),
    ("dedup_effect", X.dedup_effect, X.DEDUP_EFFECT_SQL),
    ("new_rows_only", X.new_rows_only, X.NEW_ROWS_ONLY_COLUMNS_SQL),
    ("scan_stored_keys", X.scan_stored_keys, X.SCAN_STORED_KEYS_SQL),
    ("skip_collected", X.skip_collected, X.SKIP_COLLECTED_SQL),
    ("check_required", X.check_required, X.CHECK_REQUIRED_SQL),
    ("check_input_ids", X.check_input_ids, X.CHECK_INPUT_IDS_SQL),
    ("check_primary_key", X.check_primary_key, X.CHECK_PRIMARY_KEY_SQL),
    ("check_unique_key", X.check_unique_key, X.CHECK_UNIQUE_KEY_SQL),
    ("check_domain", X.check_domain, X.CHECK_DOMAIN_SQL),
    ("check_foreign_key", X.check_foreign_key, X.CHECK_FOREIGN_KEY_SQL),
    ("check_lengths", X.check_lengths, X.CHECK_LENGTHS_SQL),
    ("normalize_strict", C.normalize_strict, C.NORMALIZE_STRICT_SQL),
    ("normalize_soft", C.normalize_soft, C.NORMALIZE_SOFT_SQL),
    ("trim_fill", C.trim_fill, C.TRIM_FILL_SQL),
    ("union_corpora", C.union_corpora, C.UNION_CORPORA_SQL),
    ("union_keys", C.union_keys, C.UNION_KEYS_SQL),
    ("canonical_lookup", C.canonical_lookup, C.CANONICAL_LOOKUP_SQL),
    ("corpus_duplicate_groups", C.corpus_duplicate_groups, C.CORPUS_DUPLICATE_GROUPS_SQL),
    ("internal_duplicates", C.internal_duplicates, C.INTERNAL_DUPLICATES_SQL),
    ("empty_questions", C.empty_questions, C.EMPTY_QUESTIONS_SQL),
    ("flag_existing", C.flag_existing, C.FLAG_EXISTING_SQL),
    ("match_details", C.match_details, C.MATCH_DETAILS_SQL),
    ("review_duplicate_ids", C.review_duplicate_ids, C.REVIEW_DUPLICATE_IDS_SQL),
    ("curate_new_qa", C.curate_new_qa, C.CURATE_NEW_QA_SQL),
    ("readiness_counts", C.readiness_counts, C.READINESS_COUNTS_SQL),
    ("finalize_qa_sets", C.finalize_qa_sets, C.FINALIZE_QA_SETS_SQL),
    ("duplicate_id_details", C.duplicate_id_details, C.DUPLICATE_ID_DETAILS_SQL),
    ("answered_without_id", C.answered_without_id_rows, C.ANSWERED_WITHOUT_ID_SQL),
    ("check_non_blank", C.check_non_blank, C.CHECK_NON_BLANK_SQL),
    ("null_counts", C.null_counts, C.NULL_COUNTS_SQL),
    ("surplus_duplicates", C.surplus_duplicates, C.SURPLUS_DUPLICATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, run, sql):
    d = tables_dir(folder)
    assert_same_rows(df_rows(run(spark, d)), duck_rows(sql, d))


def test_profile_and_distinct_questions_of_a_small_export(spark, tmp_path):
    # made-up export: a repeated key, a NULL batch, 3000 more questions in one batch
    rows = [(0, "T0", "2026-07-01", "q"), (1, "T1", "2026/07/02", "q"), (2, "T2", None, "q")]
    rows += [(n, f"T{n}", "2026-08-01", f"question {n % 3000}") for n in range(3, 6003)]
    export = spark.createDataFrame([(n, t, b, None, None, q, *[None] * 6) for n, t, b, q in rows], TEST_EXPORTS)
    export.write.parquet(str(tmp_path / "test_exports.parquet"))
    lines = {(r.section, r.item): r.value for r in X.profile_test_export(spark, str(tmp_path)).collect()}
    assert lines["shape", "n_rows"] == "6003" and lines["shape", "n_cols"] == "12"
    assert lines["non_null", "batch_id"] == "6002" and lines["null", "question"] == "0"
    assert (lines["dedup", "before_count"], lines["dedup", "after_count"], lines["dedup", "removed_count"]) == ("6003", "3002", "3001")
    assert lines["duplicate_rows", "batch_question"] == "6002" and lines["duplicate_rows", "surplus_test_id"] == "0"
    assert '"test_id":"T0"' in "".join(v for (section, _), v in lines.items() if section == "preview")
    about = {r.batch_id: (r.row_count, r.approx_questions) for r in X.approx_distinct_questions(spark, str(tmp_path)).collect()}
    assert about["B202607"] == (2, 1) and about[None] == (1, 1)
    assert about["B202608"][0] == 6000 and abs(about["B202608"][1] - 3000) <= 60
