"""Match keys, trimming and the similarity score on hand-made rows (odd characters included)."""

import pytest
from qalens.functions.text import soft_text, strict_key, trimmed_or_empty
from tests import plain_scoring as R

TEXTS = [None, "?!", "Reset  my-Password?", "EPUB 파일이 안 열려요!", "Café_2 (ß)", "​zero width",
         "tab\there\nnew line", "a b　c", "emoji 😀 ok", "ＡＢＣ full width", "", "   "]


def test_keys_match_plain_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "q string")
    got = df.select("q", strict_key("q").alias("k"), soft_text("q").alias("s")).collect()
    for r in got:
        assert r.k == R.strict_key(r.q), r.q
        assert r.s == R.soft_text(r.q), r.q
        assert r.s.replace(" ", "") == r.k


def test_known_key_examples(spark):
    df = spark.createDataFrame([("Reset  my-Password?",), ("EPUB 파일이 안 열려요!",), ("Café_2 (ß)",)], "q string")
    rows = df.select(strict_key("q"), soft_text("q")).collect()
    assert [tuple(r) for r in rows] == [
        ("resetmypassword", "reset my password"), ("epub파일이안열려요", "epub 파일이 안 열려요"), ("café_2ß", "café_2 ß")]


def test_trim_uses_unicode_white_space_but_not_zero_width_space(spark):
    df = spark.createDataFrame([("\t\n  x y 　\u001f",), ("​x​",), (None,)], "q string")
    assert [r[0] for r in df.select(trimmed_or_empty("q")).collect()] == ["x y", "​x​", ""]


SCORE_CASES = [
    ("reset password", "password reset reset", 100.0),
    ("reset password", "how to reset my password", 100.0),
    ("비밀번호를 변경하려면", "비밀번호 변경하려면요", 90.9),
    ("reset my password now", "reset my password today", 89.5),
    ("abcdefghijklmnopqrst", "abcdefghijklmnopqxyz", 85.0),
    ("abcdefghijklmnopqrst", "abcdefghijklmnopwxyz", 80.0),
    ("refund policy", "shipping time", 30.8),
    ("", "reset", 0.0),
]


def test_sorted_report_places_nulls_like_sql(spark):
    from qalens.operators.reports import sorted_report

    rows = [("B202607", None, 3), (None, "PASS", 5), ("B202607", "FAIL", 5), ("B202606", "PASS", None),
            ("B202607", "FAIL", 7), ("B202607", "PASS", 1)]
    df = spark.createDataFrame(rows, "batch_id string, evaluation string, cnt int")
    got = [tuple(r) for r in sorted_report(df, ["batch_id", ("cnt", "desc"), "evaluation"]).collect()]
    assert got == [("B202606", "PASS", None), ("B202607", "FAIL", 7), ("B202607", "FAIL", 5),
                   ("B202607", None, 3), ("B202607", "PASS", 1), (None, "PASS", 5)]
    with pytest.raises(ValueError):
        sorted_report(df, [("cnt", "down")])
