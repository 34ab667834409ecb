"""Counts after edits equal those of encoding the edited text anew."""

from hypothesis import given, settings
from hypothesis import strategies as st

from qalens.llm.token_counts import Edit, Encoder, TokenTree, cleaned_token_counts, read_vocabulary

ENCODER = Encoder(read_vocabulary())
TEXT = st.text(alphabet="ab 's\n1.,é\t", max_size=300)


@settings(max_examples=300, deadline=None)
@given(TEXT, st.lists(st.tuples(st.integers(0, 300), st.integers(0, 40), st.text(alphabet="a '\n1é", max_size=80)), max_size=5))
def test_edits_match_a_new_count(text, edits):
    tree = TokenTree.of(text, ENCODER)
    for start, length, new in edits:
        start = min(start, len(text))
        edit = Edit(start, min(start + length, len(text)), new)
        expected = text[: edit.start] + new + text[edit.end :]
        text = tree.apply(text, edit, ENCODER)
        assert text == expected
        assert tree.n_tokens == len(ENCODER.encoding.encode_ordinary(text))
        assert tree.sums[1, 0] == len(text)


def test_documents(spark, tmp_path):
    line = "made up line for the test\n"
    rows = [(1, None), (2, ""), (3, line * 3 + "end"), (None, "write to a.b@example.com now"), (4, "x" * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in cleaned_token_counts(spark, str(tmp_path)).collect()}
    n = lambda text: len(ENCODER.encoding.encode_ordinary(text))
    assert (found[1].n_tokens, found[2].n_tokens, found[3].n_tokens) == (0, 0, n(line * 3 + "end"))
    assert (found[3].n_edits, found[3].n_tokens_edited) == (2, n(line + "end"))
    assert found[None].n_tokens_edited == n("write to [email] now")
