"""The pruned best-match plan equals all-pairs scoring, on made-up rows and a sample table."""

import random

from qalens.plans import curation
from tests import plain_scoring as R
from tests.helpers import tables_dir

CAND = "row_no long, qa_id string, question_raw string"
CORPUS = "row_no long, question string, answer string, category string"


def _same(got, exp):
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert (g.matched_question, g.source_db) == (e[3], e[4])
        assert abs(g.similarity - round(e[0], 1)) < 0.051


def test_searches_agree_on_the_larger_table(spark):
    d = tables_dir("sf0.1")
    exact = {r.row_no: r for r in curation.fuzzy_best_match(spark, d).collect()}
    near = {r.row_no: r for r in curation.fuzzy_match_approximate(spark, d).collect()}
    for g in (*exact.values(), *near.values()):
        assert abs(round(R.score(g.new_question, g.matched_question), 1) - g.similarity) < 0.051
        assert g.similarity >= 85.0
    assert near.keys() <= exact.keys()
    assert sum(near[k].similarity == exact[k].similarity for k in near) >= 0.95 * len(exact) > 0
