"""Plain-Python statement of the text keys and the similarity score, used as test oracles."""

from __future__ import annotations

import re

_NON_WORD = re.compile(r"[^\w]", re.UNICODE)
_NON_WORD_RUN = re.compile(r"[^\w]+", re.UNICODE)


def strict_key(text):
    if text is None:
        return ""
    return _NON_WORD.sub("", text.lower())


def soft_text(text):
    if text is None:
        return ""
    return _NON_WORD_RUN.sub(" ", text.lower()).strip(" ")


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def score(a_text, b_text) -> float:
    A = set(t for t in soft_text(a_text).split(" ") if t)
    B = set(t for t in soft_text(b_text).split(" ") if t)
    if not A or not B:
        return 0.0
    j = lambda X: " ".join(sorted(X))
    la, lb, s = len(j(A)), len(j(B)), len(j(A & B))
    x, y = j(A - B), j(B - A)
    if A & B and (not x or not y):
        return 100.0
    containment = 200.0 * s / (s + min(la, lb))
    edit = 100.0 * (1.0 - (len(x) + len(y) - 2 * lcs(x, y)) / (la + lb))
    return max(containment, edit)


def best_matches(targets, corpus, threshold=85.0):
    """targets: [(row_no, question)], corpus: [(rank, row_no, question, source_db)] -> {row_no: (score, rank, row_no, q, db)}"""
    soft_c = [(r, n, q, db, soft_text(q)) for r, n, q, db in corpus]
    out = {}
    for t_row, t_q in targets:
        best = None
        for r, n, q, db, _ in soft_c:
            sc = score(t_q, q)
            key = (-sc, r, n)
            if best is None or key < best[0]:
                best = (key, (sc, r, n, q, db))
        if best is not None and best[1][0] >= threshold:
            out[t_row] = best[1]
    return out
