"""Follow-up work on stored test results: routes, backlogs, recurring failures, retest chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.rates import pct
from qalens.functions.similarity import round_score
from qalens.functions.text import strict_key
from qalens.operators.dedup import canonical_lookup, union_keys
from qalens.operators.fuzzy import best_matches
from qalens.session import materialize


def route_followups(tests: DataFrame, routes: DataFrame) -> DataFrame:
    """Every FAIL test with the follow-up route and owner of its failure type (NULL when none).

    The route table is a small lookup; it is broadcast only after its size is checked.
    """
    fails = tests.where(F.col("evaluation") == "FAIL").select(
        "test_id", "batch_id", "category", "question", "failure_type", "action_required")
    r = routes.select(F.col("failure_type").alias("_ft"), "follow_up", "owner_team")
    return fails.join(r, fails["failure_type"] == r["_ft"], "left").drop("_ft")


def followup_backlog(routed: DataFrame) -> DataFrame:
    return routed.groupBy("batch_id", "follow_up", "owner_team").agg(
        F.count(F.lit(1)).alias("failed_count"),
        F.count(F.col("action_required")).alias("with_action_count"),
    )


def recurring_failures(tests: DataFrame) -> DataFrame:
    """Questions failing in two or more distinct batches."""
    fails = tests.where((F.col("evaluation") == "FAIL") & F.col("batch_id").isNotNull())
    return (
        fails.groupBy("question")
        .agg(
            F.count_distinct("batch_id").alias("fail_batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count_if(F.col("failure_type") == "DB_GAP").alias("db_gap_count"),
        )
        .where(F.col("fail_batches") >= 2)
    )


def retest_comparison(tests: DataFrame) -> DataFrame:
    """Each retest beside the stored test it repeats, with the kind of change."""
    r = tests.where(F.col("retest_of_test_id").isNotNull()).select(
        "test_id", "retest_of_test_id", "batch_id", "evaluation", "chatbot_result")
    o = tests.select(
        F.col("test_id").alias("original_test_id"), F.col("batch_id").alias("original_batch_id"),
        F.col("evaluation").alias("original_evaluation"), F.col("chatbot_result").alias("original_chatbot_result"))
    j = r.join(o, r["retest_of_test_id"] == o["original_test_id"])
    ev, oev = F.col("evaluation"), F.col("original_evaluation")
    change = (
        F.when((oev == "FAIL") & (ev == "PASS"), "FIXED")
        .when((oev == "PASS") & (ev == "FAIL"), "REGRESSED")
        .when(ev.isNotNull() & (ev == oev), "SAME")
        .otherwise("OTHER")
    )
    return j.select("test_id", "original_test_id", "batch_id", "original_batch_id", "evaluation",
                    "original_evaluation", "chatbot_result", "original_chatbot_result", change.alias("change"))


def retest_chain_roots(tests: DataFrame) -> DataFrame:
    """Root of every test's retest chain, by pointer jumping among the retests alone.

    A retest points to its stored parent, or to itself when its link names a missing test
    (``broken``). Every round replaces the pointer of an open retest by its pointer's pointer,
    which doubles the distance covered, so a chain of length n resolves in about log2(n) rounds. A
    pointer to a test that is no retest has reached the root. When a round settles nothing, the
    open retests lead into a loop: their root and depth are NULL and ``broken`` is true. Rounds are
    checkpointed to the shared checkpoint folder, so a lost executor recomputes one round. Tests
    that are no retests take part in the first and the last join only.
    """
    ids = tests.select(F.col("test_id").alias("parent"))
    retests = tests.where("retest_of_test_id is not null").select("test_id", "retest_of_test_id")
    linked = retests.join(ids, retests["retest_of_test_id"] == ids["parent"], "left")
    known = F.col("parent").isNotNull()
    state = materialize(linked.select(
        "test_id",
        F.coalesce("parent", "test_id").alias("ptr"),
        known.cast("int").alias("dist"),
        known.alias("open"),
        (~known).alias("broken"),
    ))
    open_count = state.where("open").count()
    while open_count:
        ahead = state.select(F.col("test_id").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("dist").alias("_dist"),
                             F.col("open").alias("_open"), F.col("broken").alias("_broken"))
        moved = state.where("open").join(ahead, "ptr", "left").select(
            "test_id",
            F.coalesce("_ptr", "ptr").alias("ptr"),
            (F.col("dist") + F.coalesce("_dist", F.lit(0))).alias("dist"),
            F.coalesce("_open", F.lit(False)).alias("open"),
            F.coalesce("_broken", F.lit(False)).alias("broken"),
        )
        state = materialize(state.where("not open").unionByName(moved))
        still_open = state.where("open").count()
        if still_open == open_count:
            break
        open_count = still_open
    return tests.select("test_id").join(state, "test_id", "left").select(
        "test_id",
        F.when(F.coalesce("open", F.lit(False)), None).otherwise(F.coalesce("ptr", "test_id")).alias("root_test_id"),
        F.when(F.coalesce("open", F.lit(False)), None).otherwise(F.coalesce("dist", F.lit(0))).cast("int").alias("depth"),
        F.coalesce(F.col("open") | F.col("broken"), F.lit(False)).alias("broken"),
    )


def db_gap_candidates(tests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Knowledge-gap questions whose strict key is in no corpus question: input for new QA."""
    gaps = tests.where(F.col("failure_type") == "DB_GAP").select(
        "test_id", "batch_id", "question", strict_key("question").alias("question_norm")).where(F.col("question_norm") != "")
    missing = gaps.join(union_keys(corpus), "question_norm", "left_anti")
    return missing.groupBy("question_norm").agg(
        F.min(F.struct("test_id", "question")).getField("question").alias("example_question"),
        F.count(F.lit(1)).alias("gap_count"),
        F.count_distinct("batch_id").alias("batch_count"),
    )


def first_tests(tests: DataFrame) -> DataFrame:
    """The first test of each question that was tested in several batches: smallest batch_id, then test_id."""
    dated = tests.where(F.col("batch_id").isNotNull())
    found = dated.groupBy("question").agg(F.min(F.struct("batch_id", "test_id")).alias("first"), F.max("batch_id").alias("last_batch"))
    return found.where("first.batch_id < last_batch").select("question", "first")


def with_retest_links(tests: DataFrame, firsts: DataFrame) -> DataFrame:
    """``tests`` with ``retest_of_test_id`` filled where it is NULL and the question's first test is of an earlier batch.

    ``is_new`` marks the links filled here. Links that exist stay, whatever they name.
    """
    is_new = F.coalesce(F.col("retest_of_test_id").isNull() & (F.col("first.batch_id") < F.col("batch_id")), F.lit(False))
    joined = tests.join(firsts, "question", "left").withColumn("is_new", is_new)
    return joined.withColumn("retest_of_test_id", F.when(F.col("is_new"), F.col("first.test_id")).otherwise(F.col("retest_of_test_id"))).drop("first")


def retest_queue(tests: DataFrame, answer_sources: DataFrame, corpus: DataFrame) -> DataFrame:
    """Failed tests, not asked again yet, whose QA row was updated after the failure.

    For a knowledge gap these are the corpus rows with the same strict key, otherwise the row that gave the
    answer. If any of them was updated later, the latest one was; so one row for each key is enough.
    """
    asked_again = tests.select(F.col("retest_of_test_id").alias("test_id"))
    failed = tests.where(F.col("evaluation") == "FAIL").join(asked_again, "test_id", "left_anti")
    is_gap = F.coalesce(F.col("failure_type") == "DB_GAP", F.lit(False))
    updated = corpus.where(F.col("updated_at").isNotNull())
    latest = F.max_by(F.struct(F.col("row_no").alias("qa_row_no"), "updated_at"), F.struct("updated_at", -F.col("row_no"))).alias("qa")
    by_key = updated.groupBy(strict_key("question").alias("key")).agg(latest).where("key <> ''")
    gaps = failed.where(is_gap).withColumn("key", strict_key("question")).join(by_key, "key")
    by_row = updated.groupBy(F.col("row_no").alias("row_no_2025")).agg(latest)
    others = failed.where(~is_gap).join(answer_sources.select("test_id", "row_no_2025"), "test_id").join(by_row, "row_no_2025")
    columns = ["test_id", "batch_id", "question", "failure_type", "tested_at", "qa"]
    found = gaps.select(*columns).unionByName(others.select(*columns)).where("qa.updated_at > tested_at")
    return found.select(*columns[:-1], "qa.*")


def retest_fix_rate(compared: DataFrame) -> DataFrame:
    """Per batch of the retest: how many retested failures pass now, from the rows of ``retest_comparison``.

    Retests that nobody judged PASS or FAIL count as retests but stay out of the rate.
    """
    verdict = F.col("evaluation")
    counts = compared.where("original_evaluation = 'FAIL'").groupBy("batch_id").agg(
        F.count("*").alias("retest_count"),
        F.count_if(verdict == "PASS").alias("fixed_count"),
        F.count_if(verdict == "FAIL").alias("still_failing_count"),
    )
    return counts.withColumn("fix_rate", pct("fixed_count", F.col("fixed_count") + F.col("still_failing_count")))


def open_failures(tests: DataFrame) -> DataFrame:
    """Questions whose last judged test failed, with the failures since their last PASS.

    Tests are ordered by batch, then test id. Only questions that are still open are joined back to their failures.
    """
    judged = tests.where("batch_id is not null and evaluation in ('PASS', 'FAIL')").select(
        "question", F.struct("batch_id", "test_id").alias("at"), "evaluation", "failure_type")
    open_ = judged.groupBy("question").agg(
        F.max(F.struct("at", "evaluation", "failure_type")).alias("last"),
        F.max(F.when(F.col("evaluation") == "PASS", F.col("at"))).alias("last_pass"),
    ).where("last.evaluation = 'FAIL'")
    fails = judged.where("evaluation = 'FAIL'").select("question", "at").join(open_, "question")
    since = fails.where(F.col("last_pass").isNull() | (F.col("at") > F.col("last_pass"))).groupBy("question").agg(
        F.min("at.batch_id").alias("since_batch_id"), F.count("*").alias("fail_count"), F.max("last").alias("last"))
    return since.select("question", "since_batch_id", "fail_count", F.col("last.at.test_id").alias("last_test_id"),
                        F.col("last.at.batch_id").alias("last_batch_id"), "last.failure_type")


def triage_knowledge_gaps(tests: DataFrame, corpus: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Unanswered questions, each with the corpus question that should have answered it, if there is one.

    A question with an equal strict key matches first; only the others go through the search for similar
    questions. With a match the chatbot's search needs work (REVISE_MATCH), else the corpus does (ADD_KNOWLEDGE).
    """
    gaps = tests.where("chatbot_result = 'NO_MATCH' and collection_status = 'SUCCESS'").groupBy("question").agg(F.count("*").alias("test_count"))
    keyed = gaps.withColumn("question_norm", strict_key("question")).where("question_norm <> ''")
    keyed = materialize(keyed.join(canonical_lookup(corpus).drop("matched_row_no"), "question_norm", "left"))
    known = F.col("source_db").isNotNull()
    others = keyed.where(~known).select(F.col("question").alias("question_raw"), "test_count")
    similar = best_matches(others, corpus, threshold).select(
        F.col("question_raw").alias("question"), "matched_question", "source_db", round_score(F.col("score")).alias("similarity"))
    exact = keyed.where(known).select("question", "test_count", "matched_question", "source_db", F.lit(100.0).alias("similarity"))
    rest = others.withColumnRenamed("question_raw", "question").join(similar, "question", "left")
    follow_up = F.when(known, "REVISE_MATCH").otherwise("ADD_KNOWLEDGE").alias("follow_up")
    return exact.unionByName(rest).select("question", "test_count", follow_up, "matched_question", "source_db", "similarity")
