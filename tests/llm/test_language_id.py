import random

from pyspark.sql import functions as F

from pricepoint.llm.language_id import identify_languages
from pricepoint.llm.symbols import letters
from tests.llm.helpers import DOCS
from tests.llm.test_quality_model import prose


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(2)
    rows = [(i, prose(draw, lang), lang if i % 10 else None, None, None) for i, lang in enumerate(["en", "fr"] * 100)]
    odd = [(900, None), (901, ""), (902, "123 :-) \n"), (903, "THE RIVER, THE BRIDGES"), (904, "river " * 100_000), (None, "une rivière"),
           (905, "щжцч ъыэю зхйк " * 20)]
    docs = spark.createDataFrame(rows + [(i, t, "de", None, None) for i, t in odd], DOCS)
    out = {r.doc_id: r for r in identify_languages(docs, learn=F.col("doc_id") < 150).collect()}
    assert len(out) == len(rows) + len(odd)
    assert all(out[i].lang_pred == ("en", "fr")[i % 2] and out[i].accepted and 0.5 < out[i].score <= 1 for i in range(200))
    assert [(out[i].lang_pred, out[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert [out[i].lang_pred for i in (903, 904, None)] == ["en", "en", "fr"]
    assert not out[905].accepted


def test_nothing_to_learn_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "text", None, None, None)], DOCS)
    assert [tuple(r)[:3] for r in identify_languages(docs, F.lit(True)).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_letters_keep_one_gap_between_words():
    assert list(letters("Ab -- c!")) == [1, 2, 0, 3, 0] and not len(letters("12 ."))
