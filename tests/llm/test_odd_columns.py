"""Extra columns of any name pass through the filters unchanged."""

import pytest

from pricepoint.llm import exact_dedup, near_dedup, quality_model, repeated_passages, shingle_join
from pricepoint.llm.symbols import letters, symbols

NAMES = ["_id", "_ID_2", "_text", "_key", "_hash", "_rank", "_foreign", "first", "root", "fingerprint", "digest", "part", "shard", "n",
         "node", "repeated", "shared", "perplexity", "text_key"]
LINE = "a line of eight words that comes again"


@pytest.fixture
def docs(spark):
    texts = ["one text of its own", "one text of its own", f"{LINE}\nand more", f"{LINE}\nand less of it", None, ""]
    rows = [(i, t, "en", None, 0, *[f"{name} {i}" for name in NAMES]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
        f"`{name}` string" for name in NAMES))


@pytest.mark.parametrize(("keep", "left"), [
    (exact_dedup.keep_one_copy, {1, 2, 3, 5}), (near_dedup.keep_one_of_each_group, {0, 2, 3, 4}),
    (lambda docs: quality_model.keep_good(docs, docs.select("doc_id")), {0, 1, 2, 3}),
    (repeated_passages.cut_repeated_passages, {0, 1, 2, 3, 4, 5})])
def test_clashing_columns_stay(docs, keep, left):
    out = keep(docs)
    assert out.columns[:len(docs.columns)] == docs.columns
    for r in out.collect():
        assert [r[name] for name in NAMES] == [f"{name} {r.doc_id}" for name in NAMES]
        left = left - {r.doc_id}
    assert not left


def test_reports_ignore_other_columns(docs):
    assert {r.doc_id: r.component_id for r in shingle_join.join_similar(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5}


def test_letters_beyond_the_basic_plane():
    for text in ("\U00020000\U000323af", "\U00010330\U00010331"):  # rare ideographs, Gothic
        assert (letters(text) > 0).all() and (symbols(text) >= 44).all()
    assert not letters("\U0001f600\U000e0001\U0010ffff").any()  # a face, a tag, the last code
