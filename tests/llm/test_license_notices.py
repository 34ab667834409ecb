"""License notices in made-up texts, against a search of the whole text without seeds."""

import random

from qalens.llm import license_notices as notices

TEXTS = {
    1: "Released under the MIT\n  License.",
    2: "Siehe die Apache Licence, Version 2.0 – ÄPFEL.",
    3: "mit license mit license; GNU General Public License",
    4: "Permission is hereby granted, free of charge, to any persons obtaining copy of this",
    5: "submit licenses. The public took a general license",
    6: "",
    7: None,
    8: "emit " * 30_000 + "Licensed under CC BY-NC 4.0",
}


def test_labels_and_places(spark):
    rows = [(i, text, "clash") for i, text in TEXTS.items()] + [(1, TEXTS[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = [(r.doc_id, r.n_words, r.notices) for r in notices.scan_licenses(docs).collect()]
    assert len(found) == len(rows)
    got = {i: (n, [(m.label, m.errors, m.first_word) for m in ms]) for i, n, ms in found}
    assert got == {
        1: (5, [("mit", 0, 3)]),
        2: (9, [("apache", 1, 2)]),
        3: (8, [("mit", 0, 0), ("mit", 0, 2), ("gpl", 0, 5)]),
        4: (14, [("mit", 3, 0)]),
        5: (8, []),
        6: (0, []),
        7: (0, []),
        8: (30_007, [("cc", 0, 30_000)]),
    }
    for i, _, ms in found:
        for m in ms:
            cut = TEXTS[i][m.start : m.end]
            assert abs(len(cut.replace(",", "").replace("\n ", "")) - len(m.notice)) <= notices.max_errors(m.notice), cut


def test_empty_table(spark):
    assert notices.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_seeds_lose_no_notice():
    rng = random.Random(3)
    for _ in range(400):
        notice = rng.choice([*notices.NAMES, *notices.GRANTS])
        text = list(notice)
        for _ in range(rng.randrange(notices.max_errors(notice) + 3)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", "q"])
        words = " ".join(f"ab cd {''.join(text)} ef license general".split())
        expected = {n for n in (*notices.NAMES, *notices.GRANTS) if notices._with_errors(n).search(words)}
        assert {n.notice for n in notices.find_notices(words)} == expected, words
