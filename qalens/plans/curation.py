"""Curation of new QA candidates: keys, exact and fuzzy duplicates, verdicts, final sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.similarity import round_score, similarity_score, token_set
from qalens.functions.text import soft_text, strict_key, trimmed_or_empty
from qalens.operators import checks, dedup, fuzzy, profile
from qalens.operators.curation import answered_without_id, finalize, funnel, readiness_counts as _readiness, threshold_report
from qalens.operators.reports import sorted_report
from qalens.session import fresh_path, materialize
from qalens.sources.tables import read_table

FUZZY_THRESHOLD = 85.0


def _cands(spark, d):
    return read_table(spark, d, "qa_candidates")


def _corpus(spark, d):
    return dedup.union_corpora(read_table(spark, d, "qa_existing_2024"), read_table(spark, d, "qa_existing_2025"))


def _verdicts(spark, d):
    return read_table(spark, d, "review_verdicts")


def normalize_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cands(spark, tables_dir).select("row_no", strict_key("question_raw").alias("question_norm"))


def normalize_soft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cands(spark, tables_dir).select("row_no", soft_text("question_raw").alias("question_soft"))


def trim_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cands(spark, tables_dir).select(
        "row_no", trimmed_or_empty("question_raw").alias("question_trimmed"),
        trimmed_or_empty("answer_clean").alias("answer_clean_trimmed"))


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _corpus(spark, tables_dir)


def union_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.union_keys(_corpus(spark, tables_dir))


def canonical_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.canonical_lookup(_corpus(spark, tables_dir))


def corpus_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.corpus_duplicate_groups(_corpus(spark, tables_dir))


def internal_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.internal_duplicates(_cands(spark, tables_dir))


def empty_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.empty_questions(_cands(spark, tables_dir))


def flag_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.flag_existing(_cands(spark, tables_dir), _corpus(spark, tables_dir)).select(
        "row_no", "qa_id", "question_raw", "question_norm", "existing_duplicate")


def match_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.match_details(_cands(spark, tables_dir), _corpus(spark, tables_dir))


def review_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.review_duplicate_ids(_verdicts(spark, tables_dir))


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of each candidate with the 2024 corpus row of the same row_no."""
    a = _cands(spark, tables_dir).select("row_no", F.col("question_raw").alias("question_a"))
    b = read_table(spark, tables_dir, "qa_existing_2024").select("row_no", F.col("question").alias("question_b"))
    pairs = a.join(b, "row_no")
    score = similarity_score(token_set(soft_text("question_a")), token_set(soft_text("question_b")))
    return pairs.select("row_no", "question_a", "question_b", round_score(score).alias("similarity"))


def fuzzy_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy.fuzzy_best_match(_cands(spark, tables_dir), _corpus(spark, tables_dir), FUZZY_THRESHOLD)


def fuzzy_match_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best matches by a cheaper search that may miss a few; for corpora too large for the exact one."""
    return fuzzy.fuzzy_best_match(_cands(spark, tables_dir), _corpus(spark, tables_dir), FUZZY_THRESHOLD, exact=False)


def _final_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.curate(_cands(spark, tables_dir), _corpus(spark, tables_dir), _verdicts(spark, tables_dir))


def curate_new_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the final new set and the funnel to a fresh shared folder; returns the set as written."""
    inputs = (read_table(spark, tables_dir, name) for name in ("qa_candidates", "qa_existing_2024", "qa_existing_2025", "review_verdicts"))
    return run_curation(spark, *inputs, fresh_path(spark, "curation"))[0]


def dedup_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, corpus, verdicts = _cands(spark, tables_dir), _corpus(spark, tables_dir), _verdicts(spark, tables_dir)
    fuzzy_rows = fuzzy.fuzzy_best_match(cands, corpus, FUZZY_THRESHOLD)
    return funnel(cands, corpus, verdicts, fuzzy_rows)


def finalize_qa_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate and write the managed sets and audits to a fresh shared folder; returns the rows as written."""
    target = fresh_path(spark, "final-sets")
    run_finalize(spark, materialize(_final_qa(spark, tables_dir)), target)
    return read_final_sets(spark, target)


def readiness_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readiness(_final_qa(spark, tables_dir))


def duplicate_id_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.key_duplicates(_cands(spark, tables_dir), ["qa_id"]).select("row_no", "qa_id", "source_id", "question_raw")


def answered_without_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answered_without_id(_cands(spark, tables_dir))


def check_non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.non_blank(_cands(spark, tables_dir)).select("row_no", "qa_id", "question_raw")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts([
        ("qa_candidates", _cands(spark, tables_dir), ["qa_id", "question_raw", "answer_clean"]),
        ("test_exports", read_table(spark, tables_dir, "test_exports"), ["question"]),
    ])


def surplus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = profile.surplus_count(read_table(spark, tables_dir, "test_exports"), "test_id", skip_null=False)
    c = profile.surplus_count(_cands(spark, tables_dir), "qa_id", skip_null=True)
    return reduce(DataFrame.unionByName, [
        e.select(F.lit("test_exports").alias("table_name"), F.lit("test_id").alias("column_name"), "surplus_count"),
        c.select(F.lit("qa_candidates").alias("table_name"), F.lit("qa_id").alias("column_name"), "surplus_count"),
    ])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). Keys use the same Unicode classes as the Spark expressions.

STRICT_SQL = "regexp_replace(lower(COALESCE({c}, '')), '[^\\p{{L}}\\p{{N}}_]', '', 'g')"
SOFT_SQL = "trim(regexp_replace(lower(COALESCE({c}, '')), '[^\\p{{L}}\\p{{N}}_]+', ' ', 'g'))"
TRIM_SQL = (
    "regexp_replace(COALESCE({c}, ''), "
    "'^[\\t-\\r\\x{{1C}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{1C}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"
)

CORPUS_SQL = """
SELECT 'QA2024' AS source_db, 0 AS source_rank, row_no, question, answer, category, CAST(NULL AS TIMESTAMP) AS updated_at
FROM qa_existing_2024
UNION ALL
SELECT 'QA2025', 1, row_no, question, answer, category, updated_at FROM qa_existing_2025
"""

NORMALIZE_STRICT_SQL = f"SELECT row_no, {STRICT_SQL.format(c='question_raw')} AS question_norm FROM qa_candidates"
NORMALIZE_SOFT_SQL = f"SELECT row_no, {SOFT_SQL.format(c='question_raw')} AS question_soft FROM qa_candidates"
TRIM_FILL_SQL = (
    f"SELECT row_no, {TRIM_SQL.format(c='question_raw')} AS question_trimmed, "
    f"{TRIM_SQL.format(c='answer_clean')} AS answer_clean_trimmed FROM qa_candidates"
)

UNION_CORPORA_SQL = f"SELECT source_db, row_no, question, answer, category, updated_at FROM ({CORPUS_SQL})"

UNION_KEYS_SQL = f"SELECT DISTINCT {STRICT_SQL.format(c='question')} AS question_norm FROM ({CORPUS_SQL})"

CANONICAL_LOOKUP_SQL = f"""
SELECT question_norm, question AS matched_question, source_db, row_no AS matched_row_no FROM (
  SELECT *, {STRICT_SQL.format(c='question')} AS question_norm FROM ({CORPUS_SQL}))
QUALIFY row_number() OVER (PARTITION BY question_norm ORDER BY source_rank, row_no) = 1
"""

CORPUS_DUPLICATE_GROUPS_SQL = f"""
SELECT question_norm, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE source_rank = 0) AS count_2024,
  COUNT(*) FILTER (WHERE source_rank = 1) AS count_2025, COUNT(DISTINCT answer) AS distinct_answers
FROM (SELECT *, {STRICT_SQL.format(c='question')} AS question_norm FROM ({CORPUS_SQL}))
GROUP BY question_norm HAVING COUNT(*) >= 2
"""

_KEYED_CANDIDATES_SQL = f"SELECT *, {STRICT_SQL.format(c='question_raw')} AS question_norm FROM qa_candidates"

INTERNAL_DUPLICATES_SQL = f"""
SELECT row_no, qa_id, question_raw, question_norm, COUNT(*) OVER (PARTITION BY question_norm) AS group_size
FROM ({_KEYED_CANDIDATES_SQL}) QUALIFY COUNT(*) OVER (PARTITION BY question_norm) > 1
"""

EMPTY_QUESTIONS_SQL = f"SELECT row_no, qa_id, question_raw FROM ({_KEYED_CANDIDATES_SQL}) WHERE question_norm = ''"

_FLAGGED_SQL = f"""
SELECT c.*, c.question_norm IN (SELECT question_norm FROM ({UNION_KEYS_SQL})) AS existing_duplicate
FROM ({_KEYED_CANDIDATES_SQL}) c
"""

FLAG_EXISTING_SQL = f"SELECT row_no, qa_id, question_raw, question_norm, existing_duplicate FROM ({_FLAGGED_SQL})"

MATCH_DETAILS_SQL = f"""
SELECT c.row_no, c.qa_id, c.question_norm, l.matched_question, l.source_db, l.matched_question IS NOT NULL AS is_existing_dup
FROM ({_KEYED_CANDIDATES_SQL}) c LEFT JOIN ({CANONICAL_LOOKUP_SQL}) l USING (question_norm)
"""

REVIEW_DUPLICATE_IDS_SQL = "SELECT DISTINCT qa_id FROM review_verdicts WHERE review_result = 'DUPLICATE'"

CURATE_NEW_QA_SQL = f"""
SELECT row_no, qa_id, source_type, source_id, question_raw, answer_raw, answer_clean, confirm_status,
  answer_final, note, question_norm, existing_duplicate, {SOFT_SQL.format(c='question_raw')} AS question_soft
FROM ({_FLAGGED_SQL}) f
WHERE NOT existing_duplicate
  AND NOT EXISTS (SELECT 1 FROM ({REVIEW_DUPLICATE_IDS_SQL}) r WHERE r.qa_id IS NOT DISTINCT FROM f.qa_id)
"""

READINESS_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_count,
  COUNT(*) FILTER (WHERE {TRIM_SQL.format(c='answer_clean')} <> '') AS ready_count,
  COUNT(*) FILTER (WHERE {TRIM_SQL.format(c='answer_clean')} = '') AS pending_count
FROM ({CURATE_NEW_QA_SQL})
"""

FINALIZE_QA_SETS_SQL = f"""
SELECT row_no, qa_id, source_type, source_id, {TRIM_SQL.format(c='question_raw')} AS question_raw, answer_raw,
  {TRIM_SQL.format(c='answer_clean')} AS answer_clean, confirm_status, answer_final, note,
  {TRIM_SQL.format(c='answer_clean')} <> '' AS is_ready
FROM ({CURATE_NEW_QA_SQL})
"""

DUPLICATE_ID_DETAILS_SQL = """
SELECT row_no, qa_id, source_id, question_raw FROM qa_candidates
QUALIFY COUNT(*) OVER (PARTITION BY qa_id) > 1
"""

ANSWERED_WITHOUT_ID_SQL = f"""
SELECT row_no, qa_id, source_id, question_raw, {TRIM_SQL.format(c='answer_clean')} AS answer_clean
FROM qa_candidates WHERE qa_id IS NULL AND {TRIM_SQL.format(c='answer_clean')} <> ''
"""

CHECK_NON_BLANK_SQL = f"SELECT row_no, qa_id, question_raw FROM qa_candidates WHERE {TRIM_SQL.format(c='question_raw')} = ''"

NULL_COUNTS_SQL = """
SELECT 'qa_candidates' AS table_name, 'qa_id' AS column_name, COUNT(*) FILTER (WHERE qa_id IS NULL) AS null_count FROM qa_candidates
UNION ALL SELECT 'qa_candidates', 'question_raw', COUNT(*) FILTER (WHERE question_raw IS NULL) FROM qa_candidates
UNION ALL SELECT 'qa_candidates', 'answer_clean', COUNT(*) FILTER (WHERE answer_clean IS NULL) FROM qa_candidates
UNION ALL SELECT 'test_exports', 'question', COUNT(*) FILTER (WHERE question IS NULL) FROM test_exports
"""

SURPLUS_DUPLICATES_SQL = """
SELECT 'test_exports' AS table_name, 'test_id' AS column_name, COUNT(*) - COUNT(DISTINCT test_id) - 
  (CASE WHEN COUNT(*) FILTER (WHERE test_id IS NULL) > 0 THEN 1 ELSE 0 END) AS surplus_count FROM test_exports
UNION ALL
SELECT 'qa_candidates', 'qa_id', COUNT(qa_id) - COUNT(DISTINCT qa_id) FROM qa_candidates
"""


def candidate_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy.near_duplicate_groups(_cands(spark, tables_dir), FUZZY_THRESHOLD)


def write_final_qa(final_qa: DataFrame, path: str) -> None:
    """Write the final new QA set as spreadsheet-ready CSV, replacing any previous output."""
    from qalens.sources.csv_files import write_csv

    write_csv(final_qa, path, mode="overwrite")


def write_review_queue(queue: DataFrame, path: str) -> None:
    """Write the review queue once: the job fails, writing nothing, if ``path`` exists."""
    from qalens.sources.csv_files import write_csv

    write_csv(queue, path, mode="errorifexists")


def review_queue(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Fuzzy candidates with empty verdict columns for a reviewer to fill in."""
    return fuzzy.fuzzy_best_match(candidates, corpus, FUZZY_THRESHOLD).withColumns(
        {"review_result": F.lit(""), "review_note": F.lit("")})


FINAL_QA_SCHEMA_DDL = (
    "row_no bigint, qa_id string, source_type string, source_id string, question_raw string, answer_raw string, "
    "answer_clean string, confirm_status string, answer_final string, note string, question_norm string, "
    "existing_duplicate boolean, question_soft string"
)


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the final new QA set to a fresh folder in the shared scratch area and read it back."""
    from pyspark.sql import types as T

    from qalens.sources.csv_files import read_csv

    target = fresh_path(spark, "final-qa-csv")
    write_final_qa(_final_qa(spark, tables_dir), target)
    return read_csv(spark, target, T._parse_datatype_string(FINAL_QA_SCHEMA_DDL))


def export_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the review queue to a fresh folder (write-once) and read it back."""
    from qalens.schemas import FUZZY_REVIEW
    from qalens.sources.csv_files import read_csv

    target = fresh_path(spark, "review-queue")
    write_review_queue(review_queue(_cands(spark, tables_dir), _corpus(spark, tables_dir)), target)
    return read_csv(spark, target, FUZZY_REVIEW)


# ---------------------------------------------------------------------------------------------
# End-to-end jobs that write their outputs.

def read_curation_inputs(spark: SparkSession, candidates: str, corpus_2024: str, corpus_2025: str,
                         verdicts: str | None = None, fmt: str = "parquet"):
    """Read the curation inputs with declared string schemas; verdicts are optional."""
    from qalens.schemas import QA_CANDIDATES, QA_EXISTING_2024, QA_EXISTING_2025, REVIEW_VERDICTS
    from qalens.sources.csv_files import read_csv

    def read(path, schema):
        return read_csv(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).parquet(path)

    v = read(verdicts, REVIEW_VERDICTS) if verdicts else None
    return (read(candidates, QA_CANDIDATES), read(corpus_2024, QA_EXISTING_2024),
            read(corpus_2025, QA_EXISTING_2025), v)


def run_curation(spark: SparkSession, candidates: DataFrame, corpus_2024: DataFrame, corpus_2025: DataFrame,
                 verdicts: DataFrame | None, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Curate, write ``<out_dir>/final`` (replacing the previous output) and ``<out_dir>/funnel``.

    Returns the final set and the funnel row as written. Verdicts are optional; this job never writes a
    review queue, so it cannot overwrite verdicts a person is filling in.
    """
    from qalens.sources.csv_files import read_csv
    from qalens.sources.csv_files import write_csv

    corpus = dedup.union_corpora(corpus_2024, corpus_2025)
    final = dedup.curate(candidates, corpus, verdicts)
    write_final_qa(final, f"{out_dir}/final")
    report = funnel(candidates, corpus, verdicts, fuzzy.fuzzy_best_match(candidates, corpus, FUZZY_THRESHOLD))
    write_csv(report, f"{out_dir}/funnel", mode="overwrite")
    from pyspark.sql import types as T

    written = read_csv(spark, f"{out_dir}/final", T._parse_datatype_string(FINAL_QA_SCHEMA_DDL))
    return written, read_csv(spark, f"{out_dir}/funnel", report.schema)


def read_final_sets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ready and pending rows that ``run_finalize`` wrote, told apart by ``is_ready``."""
    from qalens.schemas import QA_CANDIDATES
    from qalens.sources.csv_files import read_csv

    ready, pending = (read_csv(spark, f"{out_dir}/{name}", QA_CANDIDATES) for name in ("ready", "pending"))
    return ready.withColumn("is_ready", F.lit(True)).unionByName(pending.withColumn("is_ready", F.lit(False)))


class BlankQuestions(ValueError):
    """Some final rows have an empty question after trimming; nothing was written."""


def run_finalize(spark: SparkSession, final_qa: DataFrame, out_dir: str) -> DataFrame:
    """Gate, then write the managed all/ready/pending sets and the audits under ``out_dir``.

    The gate (no question empty after trimming) runs before any write. Audits: null counts of
    the required columns (before filling), rows with a repeated qa_id (NULL ids included) and
    ready rows without qa_id. Returns the readiness counts.
    """
    from qalens.sources.csv_files import write_csv

    blank = checks.non_blank(final_qa).limit(1).count()
    if blank:
        raise BlankQuestions("final QA rows with an empty trimmed question; nothing written")
    managed = materialize(finalize(final_qa))
    sets = {
        "all": managed,
        "ready": managed.where(F.col("is_ready")),
        "pending": managed.where(~F.col("is_ready")),
    }
    for name, df in sets.items():
        write_csv(df.drop("is_ready"), f"{out_dir}/{name}", mode="overwrite")
    audits = {
        "null_counts": profile.null_counts([("final_qa", final_qa, ["qa_id", "question_raw", "answer_clean"])]),
        "duplicate_ids": sorted_report(
            profile.key_duplicates(final_qa, ["qa_id"]).select("row_no", "qa_id", "source_id", "question_raw"),
            ["qa_id", "row_no"]),
        "answered_without_id": answered_without_id(final_qa),
    }
    for name, df in audits.items():
        write_csv(df, f"{out_dir}/audits/{name}", mode="overwrite")
    return _readiness(final_qa)


def match_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue size and missed duplicates for each similarity threshold, judged by past reviews."""
    return threshold_report(read_table(spark, tables_dir, "reviewed_matches"))
