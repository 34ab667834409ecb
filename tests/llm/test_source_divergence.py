"""The audit against plain SQL on a small made-up corpus with odd rows."""

import duckdb
import numpy as np
import pytest

from qalens.llm import source_divergence as audit
from tests.helpers import assert_same_rows, df_rows

SCHEMA = "doc_id long, text string, lang string, source string, value string, p long"


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    words = ["the", "The", "größe", "Größe", "a", "longerthaneight", "longerthanever", "über", "x1y", "日本", "end"]
    rows = []
    for i in range(90):
        source = ["news", "web", None, ""][i % 4] if i % 3 else "news"  # one source has most rows
        rows.append((i, " ".join(rng.choice(words[: 4 + i % 8], 6)) + ". " + "z" * (i % 5), ["en", "de", None][i % 3], source, "clash", 1))
    rows += [rows[0]] * 12  # repeated rows
    rows += [(500, None, "en", "empty", "", 2), (501, "", "fr", "a", "", 2), (502, "1 2 !", "fr", None, "", None), (None, "once", "fr", "b", None, None)]
    rows.append((503, "Unbroken" * 20_000 + " the", "en", "web", "", 1))
    return rows


def test_equals_plain_sql(spark, tmp_path):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    docs.write.parquet(str(tmp_path / "documents"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents/*.parquet')")
    found = df_rows(audit.audit_sources(docs))
    assert_same_rows(found, con.execute(audit.SOURCE_DIFFERENCES_SQL).fetchall())
    assert {r[2] for r in found} == {"pair", "term"} and ("fr", "a", "pair", "b", 0, 2) in found


def test_empty_table(spark):
    assert audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counters_are_handed_on_when_full(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).na.fill("").coalesce(1)
    whole = {(r.lang, r.term, tuple(sorted(r.uses))) for r in audit.frequent_terms(docs).collect()}
    monkeypatch.setattr(audit, "MAX_ENTRIES", 3)
    monkeypatch.setattr(audit, "PIECE_BYTES", 5)
    assert {(r.lang, r.term, tuple(sorted(r.uses))) for r in audit.frequent_terms(docs).collect()} == whole


@pytest.mark.parametrize("count, total", [(0, 2), (3, 70), (10**12, 3 * 10**12 + 8)])
def test_shares_are_exact(count, total):
    assert audit.shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * (count + 2) // total
