import math
import random
from collections import Counter

import numpy as np

from pricepoint.llm import quality_model, symbols
from pricepoint.llm.symbols import N_SYMBOLS
from tests.llm.helpers import DOCS, documents

WORDS = {"en": "the river runs past stone and under old bridges while light falls".split(),
         "fr": "une rivière passe entre les pierres et sous le vieux pont".split()}


def prose(draw, lang, n=80):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n)) + "."


def test_every_code_point_gets_the_class_of_its_kind():
    for start in range(0, 0x110000, 1 << 16):
        codes = np.arange(start, start + (1 << 16), dtype="<u4")
        text = codes.tobytes().decode("utf-32-le", "surrogatepass")
        assert symbols.symbols(text).tolist() == [symbols._symbol(code) for code in codes.tolist()]


def test_costs_are_probabilities_and_follow_the_formula():
    draw = np.random.default_rng(2)
    codes = draw.integers(0, N_SYMBOLS, 4000) % 11
    grams = (codes[:-2] * N_SYMBOLS + codes[1:-1]) * N_SYMBOLS + codes[2:]
    p = np.exp(-quality_model.n_gram_costs(np.bincount(grams, minlength=quality_model.N_GRAMS)))
    np.testing.assert_allclose(p.reshape(-1, N_SYMBOLS).sum(1), 1)

    # The same by dictionaries, for one seen and one unseen trigram.
    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return lambda c: 0 if c == 0 else min(min(c, 3), max(0.1, min(c, 3) - (min(c, 3) + 1) * y * n[min(c, 3)] / n[min(c, 3) - 1]))

    three = Counter(zip(codes, codes[1:], codes[2:]))
    two = Counter((b, c) for a, b, c in three)
    one = Counter(c for b, c in two)

    def smooth(table, context, c, lower):
        cut = discounts(table.values())
        own = {k[-1]: v for k, v in table.items() if k[:-1] == context}
        total = sum(own.values())
        return (own.get(c, 0) - cut(own.get(c, 0)) + sum(map(cut, own.values())) * lower) / total if total else lower

    for a, b, c in [(codes[0], codes[1], codes[2]), (codes[0], codes[1], 12)]:
        p1 = smooth({(k,): v for k, v in one.items()}, (), c, 1 / N_SYMBOLS)
        wanted = smooth(three, (a, b), c, smooth(two, (b,), c, p1))
        assert math.isclose(p[(a * N_SYMBOLS + b) * N_SYMBOLS + c], wanted, rel_tol=1e-9)


def test_joined_shards_give_the_direct_perplexity(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, "en", draw.randrange(1, 200))) for i in range(40)] + [(90, "e " * 200_000)]
    docs = documents(spark, rows)
    costs = quality_model.train(docs, spark.createDataFrame([(0,)], "doc_id long"))
    found = {r.doc_id: r.perplexity for r in quality_model.perplexities(docs, costs).collect()}
    cost_of = dict(map(tuple, costs.collect()))
    for i, text in rows:
        direct = np.exp(np.mean([cost_of[code] for code in quality_model.trigram_codes(text).tolist()]))
        assert math.isclose(found[i], direct, rel_tol=1e-5)


def test_the_joined_model_follows_the_formula(spark):
    """The same costs as the array of all trigrams gives, for texts of exactly ``N_SYMBOLS`` different characters."""
    alphabet = "\n" + "".join(chr(0x4E00 + 7 * i) for i in range(N_SYMBOLS - 1))
    draw = random.Random(7)
    texts = [alphabet] + ["".join(alphabet[min(draw.randrange(64), draw.randrange(64))] for _ in range(900)) for _ in range(4)]
    costs = quality_model.train(documents(spark, list(enumerate(texts))), spark.createDataFrame([(1,), (2,), (3,)], "doc_id long"))
    place = {ord(c): i for i, c in enumerate(alphabet)}
    at = lambda code: (place[code >> 42] * N_SYMBOLS + place[code >> 21 & 0x1FFFFF]) * N_SYMBOLS + place[code & 0x1FFFFF]
    learned = [at(code) for text in texts[1:4] for code in quality_model.trigram_codes(text).tolist()]
    wanted = quality_model.n_gram_costs(np.bincount(learned, minlength=quality_model.N_GRAMS))
    found = dict(map(tuple, costs.collect()))
    assert set(found) == {code for text in texts for code in quality_model.trigram_codes(text).tolist()}
    for code, cost in found.items():
        assert math.isclose(cost, wanted[at(code)], rel_tol=1e-9)


def test_different_letters_have_counts_of_their_own(spark):
    known, other = "да нет да нет ", "".join(chr(ord(c) + 20) if c > " " else c for c in "да нет да нет ")
    docs = documents(spark, [(1, known * 50), (2, known * 5), (3, other * 5)])
    found = {r.doc_id: r.perplexity for r in quality_model.judge_quality(
        docs, spark.createDataFrame([(1,)], "doc_id long")).collect()}
    assert found[3] > 3 * found[2]


def test_noise_goes_and_clean_text_stays(spark):
    draw = random.Random(4)
    good = [(i, prose(draw, lang), lang, "made-up", 1) for i, lang in enumerate(["en", "fr"] * 60)]
    noise = [(500 + i, " ".join(w + "&%#" for w in prose(draw, "en").upper().split()), "en", None, None) for i in range(10)]
    odd = [(700, None, "en", None, None), (701, "", None, None, None), (None, good[0][1], None, None, None), good[1]]
    docs = spark.createDataFrame(good + noise + odd, DOCS)
    trusted = spark.createDataFrame([(i,) for i in range(0, 80)] + [(3,), (None,)], "doc_id long")
    judged = {(r.doc_id, r.lang): r.accepted for r in quality_model.judge_quality(docs, trusted).collect()}
    assert len(judged) == 120 + 10 + 3
    assert {k for k, ok in judged.items() if not ok} == {*((500 + i, "en") for i in range(10)), (700, "en"), (701, None)}
    kept = quality_model.keep_good(docs, trusted)
    assert kept.columns == docs.columns and kept.count() == 122


def test_without_trusted_text_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert [r.accepted for r in quality_model.judge_quality(documents(spark, [(1, "abc")]), none).collect()] == [True]
    assert quality_model.judge_quality(spark.createDataFrame([], DOCS), none).count() == 0
