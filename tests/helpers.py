"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb

PROJECT_TABLES = [
    "qa_candidates", "qa_existing_2024", "qa_existing_2025", "review_verdicts", "test_exports",
    "chatbot_tests", "collection_attempts", "failure_routes", "answer_sources", "reviewed_matches", "documents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return ("v", v)


def normalized(rows: Iterable) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    a, e = normalized(actual), normalized(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only actual: {sorted(sa - se, key=repr)[:5]}; "
            f"only expected: {sorted(se - sa, key=repr)[:5]}"
        )


def df_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
